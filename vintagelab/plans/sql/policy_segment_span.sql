-- uses: classified_accounts
-- Classified rows per cohort and policy by segment.
SELECT cohort, policy,
       CAST(sum(CASE WHEN segment = 'micro' THEN 1 ELSE 0 END) AS BIGINT) AS n_micro,
       CAST(sum(CASE WHEN segment = 'full' THEN 1 ELSE 0 END) AS BIGINT) AS n_full
FROM elig WHERE policy IS NOT NULL GROUP BY cohort, policy
