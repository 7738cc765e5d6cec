-- uses: classified_accounts
-- Rows and account totals of the seven stored marts.
,
mart_policy AS (
SELECT cohort, segment, policy,
       CAST(count(*) AS BIGINT) AS n_accounts,
       CASE WHEN count(p18_d0) > 0 THEN CAST(sign(sum(p18_d0)) * ((2 * abs(sum(p18_d0)) * 10 + count(p18_d0) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d0) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d0,
       CASE WHEN count(p18_d3) > 0 THEN CAST(sign(sum(p18_d3)) * ((2 * abs(sum(p18_d3)) * 10 + count(p18_d3) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d3) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d3,
       CASE WHEN count(p18_d7) > 0 THEN CAST(sign(sum(p18_d7)) * ((2 * abs(sum(p18_d7)) * 10 + count(p18_d7) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d7) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d7,
       CASE WHEN count(p18_d14) > 0 THEN CAST(sign(sum(p18_d14)) * ((2 * abs(sum(p18_d14)) * 10 + count(p18_d14) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d14) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d14,
       CASE WHEN count(p18_d30) > 0 THEN CAST(sign(sum(p18_d30)) * ((2 * abs(sum(p18_d30)) * 10 + count(p18_d30) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d30) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d30,
       round(100.0 * sum(hit_d0) / count(*), 1) AS high_d0,
       round(100.0 * sum(hit_d7) / count(*), 1) AS high_d7,
       round(100.0 * sum(hit_d30) / count(*), 1) AS high_d30,
       round(100.0 * CAST(sum(instant_d0) AS DOUBLE) / nullif(CAST(sum(spend_d0) AS DOUBLE), 0), 1) AS instant_d0,
       round(100.0 * CAST(sum(instant_d30) AS DOUBLE) / nullif(CAST(sum(spend_d30) AS DOUBLE), 0), 1) AS instant_d30,
       round(100.0 * CAST(sum(overdue6_mob1) AS DOUBLE) / nullif(CAST(sum(debt_mob1) AS DOUBLE), 0), 2) AS overdue6,
       round(100.0 * CAST(sum(overdue15_mob2) AS DOUBLE) / nullif(CAST(sum(debt_mob2) AS DOUBLE), 0), 2) AS overdue15,
       round(100.0 * CAST(sum(overdue30_mob3) AS DOUBLE) / nullif(CAST(sum(debt_mob3) AS DOUBLE), 0), 2) AS overdue30
FROM elig WHERE policy IS NOT NULL GROUP BY cohort, segment, policy
),
pd_rows AS (
  SELECT cohort, segment, policy, 'bureau_band' AS dim_name, f_bureau_band AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'rating' AS dim_name, f_rating AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'app_active' AS dim_name, f_app_active AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'is_seller' AS dim_name, f_is_seller AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'socio_tier' AS dim_name, f_socio_tier AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
),
mart_policy_dims AS (
SELECT cohort, segment, policy, dim_name, dim_value,
       CAST(count(*) AS BIGINT) AS n_accounts,
       CASE WHEN count(p18_d0) > 0 THEN CAST(sign(sum(p18_d0)) * ((2 * abs(sum(p18_d0)) * 10 + count(p18_d0) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d0) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d0,
       CASE WHEN count(p18_d7) > 0 THEN CAST(sign(sum(p18_d7)) * ((2 * abs(sum(p18_d7)) * 10 + count(p18_d7) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d7) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d7,
       CASE WHEN count(p18_d30) > 0 THEN CAST(sign(sum(p18_d30)) * ((2 * abs(sum(p18_d30)) * 10 + count(p18_d30) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d30) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d30,
       round(100.0 * sum(hit_d0) / count(*), 1) AS high_d0,
       round(100.0 * sum(hit_d30) / count(*), 1) AS high_d30,
       round(100.0 * CAST(sum(overdue6_mob1) AS DOUBLE) / nullif(CAST(sum(debt_mob1) AS DOUBLE), 0), 2) AS overdue6,
       round(100.0 * CAST(sum(overdue15_mob2) AS DOUBLE) / nullif(CAST(sum(debt_mob2) AS DOUBLE), 0), 2) AS overdue15,
       round(100.0 * CAST(sum(overdue30_mob3) AS DOUBLE) / nullif(CAST(sum(debt_mob3) AS DOUBLE), 0), 2) AS overdue30
FROM pd_rows GROUP BY cohort, segment, policy, dim_name, dim_value
),
pp_rows AS (
  SELECT cohort, segment, policy, 'bureau_band' AS dim1_name, f_bureau_band AS dim1_value, 'rating' AS dim2_name, f_rating AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'bureau_band' AS dim1_name, f_bureau_band AS dim1_value, 'app_active' AS dim2_name, f_app_active AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'bureau_band' AS dim1_name, f_bureau_band AS dim1_value, 'is_seller' AS dim2_name, f_is_seller AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'bureau_band' AS dim1_name, f_bureau_band AS dim1_value, 'socio_tier' AS dim2_name, f_socio_tier AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'rating' AS dim1_name, f_rating AS dim1_value, 'app_active' AS dim2_name, f_app_active AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'rating' AS dim1_name, f_rating AS dim1_value, 'is_seller' AS dim2_name, f_is_seller AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'rating' AS dim1_name, f_rating AS dim1_value, 'socio_tier' AS dim2_name, f_socio_tier AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'app_active' AS dim1_name, f_app_active AS dim1_value, 'is_seller' AS dim2_name, f_is_seller AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'app_active' AS dim1_name, f_app_active AS dim1_value, 'socio_tier' AS dim2_name, f_socio_tier AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
  UNION ALL
  SELECT cohort, segment, policy, 'is_seller' AS dim1_name, f_is_seller AS dim1_value, 'socio_tier' AS dim2_name, f_socio_tier AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig WHERE policy IS NOT NULL
),
mart_policy_pairs AS (
SELECT cohort, segment, policy, dim1_name, dim1_value, dim2_name, dim2_value,
       CAST(count(*) AS BIGINT) AS n_accounts,
       CASE WHEN count(p18_d0) > 0 THEN CAST(sign(sum(p18_d0)) * ((2 * abs(sum(p18_d0)) * 10 + count(p18_d0) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d0) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d0,
       CASE WHEN count(p18_d7) > 0 THEN CAST(sign(sum(p18_d7)) * ((2 * abs(sum(p18_d7)) * 10 + count(p18_d7) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d7) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d7,
       CASE WHEN count(p18_d30) > 0 THEN CAST(sign(sum(p18_d30)) * ((2 * abs(sum(p18_d30)) * 10 + count(p18_d30) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d30) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d30,
       round(100.0 * sum(hit_d0) / count(*), 1) AS high_d0,
       round(100.0 * sum(hit_d30) / count(*), 1) AS high_d30,
       round(100.0 * CAST(sum(overdue6_mob1) AS DOUBLE) / nullif(CAST(sum(debt_mob1) AS DOUBLE), 0), 2) AS overdue6,
       round(100.0 * CAST(sum(overdue15_mob2) AS DOUBLE) / nullif(CAST(sum(debt_mob2) AS DOUBLE), 0), 2) AS overdue15,
       round(100.0 * CAST(sum(overdue30_mob3) AS DOUBLE) / nullif(CAST(sum(debt_mob3) AS DOUBLE), 0), 2) AS overdue30
FROM pp_rows GROUP BY cohort, segment, policy, dim1_name, dim1_value, dim2_name, dim2_value
),
latest AS (
  SELECT customer_id, acquired_on, touched_at, channel FROM (
    SELECT customer_id, acquired_on, touched_at, coalesce(channel, 'N/D') AS channel,
           row_number() OVER (PARTITION BY customer_id, acquired_on
                              ORDER BY touched_at DESC NULLS LAST, coalesce(channel, 'N/D') ASC) AS rn
    FROM acquisition_touches) t
  WHERE rn = 1
),
elig_ch AS (
  SELECT e.*, coalesce(l.channel, 'N/D') AS channel
  FROM elig e
  LEFT JOIN latest l ON e.customer_id = l.customer_id AND CAST(e.converted_at AS DATE) = l.acquired_on
),
mart_policy_channel AS (
SELECT cohort, segment, policy, channel,
       CAST(count(*) AS BIGINT) AS n_accounts,
       CASE WHEN count(p18_d0) > 0 THEN CAST(sign(sum(p18_d0)) * ((2 * abs(sum(p18_d0)) * 10 + count(p18_d0) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d0) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d0,
       CASE WHEN count(p18_d7) > 0 THEN CAST(sign(sum(p18_d7)) * ((2 * abs(sum(p18_d7)) * 10 + count(p18_d7) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d7) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d7,
       CASE WHEN count(p18_d30) > 0 THEN CAST(sign(sum(p18_d30)) * ((2 * abs(sum(p18_d30)) * 10 + count(p18_d30) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d30) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d30,
       round(100.0 * sum(hit_d0) / count(*), 1) AS high_d0,
       round(100.0 * sum(hit_d30) / count(*), 1) AS high_d30,
       round(100.0 * CAST(sum(overdue6_mob1) AS DOUBLE) / nullif(CAST(sum(debt_mob1) AS DOUBLE), 0), 2) AS overdue6,
       round(100.0 * CAST(sum(overdue15_mob2) AS DOUBLE) / nullif(CAST(sum(debt_mob2) AS DOUBLE), 0), 2) AS overdue15,
       round(100.0 * CAST(sum(overdue30_mob3) AS DOUBLE) / nullif(CAST(sum(debt_mob3) AS DOUBLE), 0), 2) AS overdue30
FROM elig_ch WHERE policy IS NOT NULL GROUP BY cohort, segment, policy, channel
),
cd_rows AS (
  SELECT cohort, segment, channel, 'bureau_band' AS dim_name, f_bureau_band AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'rating' AS dim_name, f_rating AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'app_active' AS dim_name, f_app_active AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'is_seller' AS dim_name, f_is_seller AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'socio_tier' AS dim_name, f_socio_tier AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
),
mart_channel_dims AS (
SELECT cohort, segment, channel, dim_name, dim_value,
       CAST(count(*) AS BIGINT) AS n_accounts,
       CASE WHEN count(p18_d0) > 0 THEN CAST(sign(sum(p18_d0)) * ((2 * abs(sum(p18_d0)) * 10 + count(p18_d0) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d0) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d0,
       CASE WHEN count(p18_d7) > 0 THEN CAST(sign(sum(p18_d7)) * ((2 * abs(sum(p18_d7)) * 10 + count(p18_d7) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d7) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d7,
       CASE WHEN count(p18_d30) > 0 THEN CAST(sign(sum(p18_d30)) * ((2 * abs(sum(p18_d30)) * 10 + count(p18_d30) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d30) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d30,
       round(100.0 * sum(hit_d0) / count(*), 1) AS high_d0,
       round(100.0 * sum(hit_d30) / count(*), 1) AS high_d30,
       round(100.0 * CAST(sum(overdue6_mob1) AS DOUBLE) / nullif(CAST(sum(debt_mob1) AS DOUBLE), 0), 2) AS overdue6,
       round(100.0 * CAST(sum(overdue15_mob2) AS DOUBLE) / nullif(CAST(sum(debt_mob2) AS DOUBLE), 0), 2) AS overdue15,
       round(100.0 * CAST(sum(overdue30_mob3) AS DOUBLE) / nullif(CAST(sum(debt_mob3) AS DOUBLE), 0), 2) AS overdue30
FROM cd_rows GROUP BY cohort, segment, channel, dim_name, dim_value
),
cp_rows AS (
  SELECT cohort, segment, channel, 'bureau_band' AS dim1_name, f_bureau_band AS dim1_value, 'socio_tier' AS dim2_name, f_socio_tier AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'bureau_band' AS dim1_name, f_bureau_band AS dim1_value, 'app_active' AS dim2_name, f_app_active AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'bureau_band' AS dim1_name, f_bureau_band AS dim1_value, 'is_seller' AS dim2_name, f_is_seller AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'bureau_band' AS dim1_name, f_bureau_band AS dim1_value, 'rating' AS dim2_name, f_rating AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'socio_tier' AS dim1_name, f_socio_tier AS dim1_value, 'app_active' AS dim2_name, f_app_active AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'socio_tier' AS dim1_name, f_socio_tier AS dim1_value, 'is_seller' AS dim2_name, f_is_seller AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'socio_tier' AS dim1_name, f_socio_tier AS dim1_value, 'rating' AS dim2_name, f_rating AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'app_active' AS dim1_name, f_app_active AS dim1_value, 'is_seller' AS dim2_name, f_is_seller AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'app_active' AS dim1_name, f_app_active AS dim1_value, 'rating' AS dim2_name, f_rating AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'is_seller' AS dim1_name, f_is_seller AS dim1_value, 'rating' AS dim2_name, f_rating AS dim2_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
),
mart_channel_pairs AS (
SELECT cohort, segment, channel, dim1_name, dim1_value, dim2_name, dim2_value,
       CAST(count(*) AS BIGINT) AS n_accounts,
       CASE WHEN count(p18_d0) > 0 THEN CAST(sign(sum(p18_d0)) * ((2 * abs(sum(p18_d0)) * 10 + count(p18_d0) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d0) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d0,
       CASE WHEN count(p18_d7) > 0 THEN CAST(sign(sum(p18_d7)) * ((2 * abs(sum(p18_d7)) * 10 + count(p18_d7) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d7) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d7,
       CASE WHEN count(p18_d30) > 0 THEN CAST(sign(sum(p18_d30)) * ((2 * abs(sum(p18_d30)) * 10 + count(p18_d30) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d30) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d30,
       round(100.0 * sum(hit_d0) / count(*), 1) AS high_d0,
       round(100.0 * sum(hit_d30) / count(*), 1) AS high_d30,
       round(100.0 * CAST(sum(overdue6_mob1) AS DOUBLE) / nullif(CAST(sum(debt_mob1) AS DOUBLE), 0), 2) AS overdue6,
       round(100.0 * CAST(sum(overdue15_mob2) AS DOUBLE) / nullif(CAST(sum(debt_mob2) AS DOUBLE), 0), 2) AS overdue15,
       round(100.0 * CAST(sum(overdue30_mob3) AS DOUBLE) / nullif(CAST(sum(debt_mob3) AS DOUBLE), 0), 2) AS overdue30
FROM cp_rows GROUP BY cohort, segment, channel, dim1_name, dim1_value, dim2_name, dim2_value
),
mart_macro AS (
SELECT cohort, segment,
       CAST(count(*) AS BIGINT) AS n_accounts,
       CASE WHEN count(p18_d0) > 0 THEN CAST(sign(sum(p18_d0)) * ((2 * abs(sum(p18_d0)) * 10 + count(p18_d0) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d0) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d0,
       CASE WHEN count(p18_d3) > 0 THEN CAST(sign(sum(p18_d3)) * ((2 * abs(sum(p18_d3)) * 10 + count(p18_d3) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d3) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d3,
       CASE WHEN count(p18_d7) > 0 THEN CAST(sign(sum(p18_d7)) * ((2 * abs(sum(p18_d7)) * 10 + count(p18_d7) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d7) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d7,
       CASE WHEN count(p18_d14) > 0 THEN CAST(sign(sum(p18_d14)) * ((2 * abs(sum(p18_d14)) * 10 + count(p18_d14) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d14) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d14,
       CASE WHEN count(p18_d30) > 0 THEN CAST(sign(sum(p18_d30)) * ((2 * abs(sum(p18_d30)) * 10 + count(p18_d30) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d30) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d30,
       round(100.0 * sum(hit_d0) / count(*), 1) AS high_d0,
       round(100.0 * sum(hit_d7) / count(*), 1) AS high_d7,
       round(100.0 * sum(hit_d30) / count(*), 1) AS high_d30,
       round(100.0 * CAST(sum(overdue30_mob3) AS DOUBLE) / nullif(CAST(sum(debt_mob3) AS DOUBLE), 0), 2) AS overdue30
FROM elig GROUP BY cohort, segment
)
SELECT 'mart_policy' AS mart, CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(sum(n_accounts), 0) AS BIGINT) AS n_accounts_total FROM mart_policy
UNION ALL
SELECT 'mart_policy_dims' AS mart, CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(sum(n_accounts), 0) AS BIGINT) AS n_accounts_total FROM mart_policy_dims
UNION ALL
SELECT 'mart_policy_pairs' AS mart, CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(sum(n_accounts), 0) AS BIGINT) AS n_accounts_total FROM mart_policy_pairs
UNION ALL
SELECT 'mart_policy_channel' AS mart, CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(sum(n_accounts), 0) AS BIGINT) AS n_accounts_total FROM mart_policy_channel
UNION ALL
SELECT 'mart_channel_dims' AS mart, CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(sum(n_accounts), 0) AS BIGINT) AS n_accounts_total FROM mart_channel_dims
UNION ALL
SELECT 'mart_channel_pairs' AS mart, CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(sum(n_accounts), 0) AS BIGINT) AS n_accounts_total FROM mart_channel_pairs
UNION ALL
SELECT 'mart_macro' AS mart, CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(sum(n_accounts), 0) AS BIGINT) AS n_accounts_total FROM mart_macro
