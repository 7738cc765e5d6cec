-- uses: classified_accounts
-- Measures per cohort and segment for all 32 dimension subsets.
, c AS (SELECT *, f_bureau_band AS d_bureau_band, f_rating AS d_rating, f_app_active AS d_app_active, f_is_seller AS d_is_seller, f_socio_tier AS d_socio_tier FROM elig)
SELECT cohort, segment, d_bureau_band AS bureau_band, d_rating AS rating, d_app_active AS app_active, d_is_seller AS is_seller, d_socio_tier AS socio_tier,
       CAST(count(*) AS BIGINT) AS n_accounts,
       CASE WHEN count(p18_d30) > 0 THEN CAST(sign(sum(p18_d30)) * ((2 * abs(sum(p18_d30)) * 10 + count(p18_d30) * CAST('1000000000000000000' AS HUGEINT)) // (2 * count(p18_d30) * CAST('1000000000000000000' AS HUGEINT))) AS DOUBLE) / 10 END AS util_d30,
       round(100.0 * sum(hit_d30) / count(*), 1) AS high_d30,
       round(100.0 * CAST(sum(overdue30_mob3) AS DOUBLE) / nullif(CAST(sum(debt_mob3) AS DOUBLE), 0), 2) AS overdue30
FROM c GROUP BY cohort, segment, CUBE(d_bureau_band, d_rating, d_app_active, d_is_seller, d_socio_tier)
