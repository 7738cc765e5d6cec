-- uses: classified_accounts
-- Customer dimensions of every account with NULL replaced by the sentinel.
SELECT DISTINCT account_id, f_bureau_band AS bureau_band, f_rating AS rating, f_app_active AS app_active, f_is_seller AS is_seller, f_socio_tier AS socio_tier FROM acct
