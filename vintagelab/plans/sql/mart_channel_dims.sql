-- uses: classified_accounts
-- Standard measures per cohort, segment, channel and dimension value (all eligible rows).
, latest AS (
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
), dim_rows AS (
  SELECT cohort, segment, channel, 'bureau_band' AS dim_name, f_bureau_band AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'rating' AS dim_name, f_rating AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'app_active' AS dim_name, f_app_active AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'is_seller' AS dim_name, f_is_seller AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
  UNION ALL
  SELECT cohort, segment, channel, 'socio_tier' AS dim_name, f_socio_tier AS dim_value, p18_d0, p18_d7, p18_d30, hit_d0, hit_d30, overdue6_mob1, debt_mob1, overdue15_mob2, debt_mob2, overdue30_mob3, debt_mob3 FROM elig_ch
)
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
FROM dim_rows
GROUP BY cohort, segment, channel, dim_name, dim_value
