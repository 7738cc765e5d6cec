-- uses: classified_accounts
-- Ten most frequent unclassified labels per cohort.
, c AS (SELECT cohort, raw_group, count(*) AS n FROM elig WHERE policy IS NULL GROUP BY cohort, raw_group),
r AS (SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY n DESC, raw_group ASC NULLS FIRST) AS rk FROM c)
SELECT cohort, CAST(rk AS INTEGER) AS rank, raw_group, CAST(n AS BIGINT) AS n_accounts FROM r WHERE rk <= 10
