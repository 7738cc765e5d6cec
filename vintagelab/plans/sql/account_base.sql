-- uses: classified_accounts
-- One row per eligible account with cohort, labels, filled dimensions and utilization.
SELECT DISTINCT account_id, cohort, segment, policy, f_bureau_band AS bureau_band, f_rating AS rating, f_app_active AS app_active, f_is_seller AS is_seller, f_socio_tier AS socio_tier, pct_d0 AS util_d0, pct_d7 AS util_d7, pct_d30 AS util_d30 FROM elig
