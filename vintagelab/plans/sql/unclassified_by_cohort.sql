-- uses: classified_accounts
-- Eligible rows with and without a policy per cohort and segment.
SELECT cohort, segment, CAST(count(*) AS BIGINT) AS n_accounts, CAST(count(policy) AS BIGINT) AS n_classified,
       CAST(count(*) - count(policy) AS BIGINT) AS n_unclassified,
       round(100.0 * (count(*) - count(policy)) / count(*), 1) AS unclassified_pct
FROM elig GROUP BY cohort, segment
