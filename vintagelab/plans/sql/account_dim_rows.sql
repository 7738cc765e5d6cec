-- uses: classified_accounts
-- One row per eligible account and dimension.
, acc AS (SELECT DISTINCT account_id, f_bureau_band, f_rating, f_app_active, f_is_seller, f_socio_tier FROM elig)
SELECT account_id, 'bureau_band' AS dim_name, f_bureau_band AS dim_value FROM acc
UNION ALL
SELECT account_id, 'rating' AS dim_name, f_rating AS dim_value FROM acc
UNION ALL
SELECT account_id, 'app_active' AS dim_name, f_app_active AS dim_value FROM acc
UNION ALL
SELECT account_id, 'is_seller' AS dim_name, f_is_seller AS dim_value FROM acc
UNION ALL
SELECT account_id, 'socio_tier' AS dim_name, f_socio_tier AS dim_value FROM acc
