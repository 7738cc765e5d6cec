-- uses: classified_accounts
-- Overdue ratios per cohort and attributed channel over all eligible rows.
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
)
SELECT cohort, channel,
       CAST(count(*) AS BIGINT) AS n_accounts,
       round(100.0 * CAST(sum(overdue6_mob1) AS DOUBLE) / nullif(CAST(sum(debt_mob1) AS DOUBLE), 0), 2) AS overdue6,
       round(100.0 * CAST(sum(overdue15_mob2) AS DOUBLE) / nullif(CAST(sum(debt_mob2) AS DOUBLE), 0), 2) AS overdue15,
       round(100.0 * CAST(sum(overdue30_mob3) AS DOUBLE) / nullif(CAST(sum(debt_mob3) AS DOUBLE), 0), 2) AS overdue30
FROM elig_ch GROUP BY cohort, channel
