-- uses: classified_accounts
-- Every filled dimension value with its row count and cohort span.
, d AS (
  SELECT 'bureau_band' AS dim_name, f_bureau_band AS dim_value, cohort FROM elig
  UNION ALL
  SELECT 'rating' AS dim_name, f_rating AS dim_value, cohort FROM elig
  UNION ALL
  SELECT 'app_active' AS dim_name, f_app_active AS dim_value, cohort FROM elig
  UNION ALL
  SELECT 'is_seller' AS dim_name, f_is_seller AS dim_value, cohort FROM elig
  UNION ALL
  SELECT 'socio_tier' AS dim_name, f_socio_tier AS dim_value, cohort FROM elig
)
SELECT dim_name, dim_value, CAST(count(*) AS BIGINT) AS n_accounts, min(cohort) AS first_cohort, max(cohort) AS last_cohort
FROM d GROUP BY dim_name, dim_value
