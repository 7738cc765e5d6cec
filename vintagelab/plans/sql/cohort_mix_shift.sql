-- uses: classified_accounts
-- Each policy's share of its cohort's eligible rows and the change from the previous month.
, totals AS (SELECT cohort, count(*) AS total FROM elig GROUP BY cohort),
counts AS (SELECT cohort, policy, count(*) AS n FROM elig WHERE policy IS NOT NULL GROUP BY cohort, policy),
shares AS (
  SELECT c.cohort, c.policy, c.n, round(100.0 * c.n / t.total, 1) AS share_pct
  FROM counts c JOIN totals t ON c.cohort = t.cohort
)
SELECT s.cohort, s.policy, CAST(s.n AS BIGINT) AS n_accounts, s.share_pct, p.share_pct AS prev_share_pct,
       round(s.share_pct - p.share_pct, 1) AS change_pp
FROM shares s
LEFT JOIN shares p
  ON p.policy = s.policy AND p.cohort = strftime(CAST(s.cohort || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
