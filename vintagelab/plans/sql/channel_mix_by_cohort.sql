-- uses: classified_accounts
-- Share of each cohort's eligible rows by attributed channel.
,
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
c AS (SELECT cohort, channel, count(*) AS n FROM elig_ch GROUP BY cohort, channel)
SELECT cohort, channel, CAST(n AS BIGINT) AS n_accounts, round(100.0 * n / sum(n) OVER (PARTITION BY cohort), 1) AS share_pct
FROM c
