-- uses: classified_accounts
-- Month-over-month change of eligible rows per segment.
, c AS (SELECT segment, cohort, count(*) AS n FROM elig GROUP BY segment, cohort)
SELECT c.segment, c.cohort, CAST(c.n AS BIGINT) AS n_accounts, CAST(p.n AS BIGINT) AS prev_n_accounts,
       round(100.0 * (c.n - p.n) / p.n, 1) AS change_pct
FROM c LEFT JOIN c p
  ON p.segment = c.segment AND p.cohort = strftime(CAST(c.cohort || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
