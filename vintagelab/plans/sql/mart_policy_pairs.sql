-- uses: classified_accounts
-- Standard measures per cohort, segment, policy and dimension pair (classified rows).
, pair_rows AS (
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
)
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
FROM pair_rows
GROUP BY cohort, segment, policy, dim1_name, dim1_value, dim2_name, dim2_value
