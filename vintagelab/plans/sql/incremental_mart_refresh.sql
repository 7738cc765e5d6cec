-- uses: classified_accounts
-- After the incremental run the stored macro mart equals a full rebuild.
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
FROM elig
GROUP BY cohort, segment
