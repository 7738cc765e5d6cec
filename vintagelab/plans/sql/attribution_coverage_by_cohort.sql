-- uses: classified_accounts
-- Eligible rows with a same-day touch and with a known channel.
,
latest AS (
  SELECT customer_id, acquired_on, touched_at, channel FROM (
    SELECT customer_id, acquired_on, touched_at, coalesce(channel, 'N/D') AS channel,
           row_number() OVER (PARTITION BY customer_id, acquired_on
                              ORDER BY touched_at DESC NULLS LAST, coalesce(channel, 'N/D') ASC) AS rn
    FROM acquisition_touches) t
  WHERE rn = 1
),
keys AS (SELECT DISTINCT customer_id, acquired_on FROM acquisition_touches)
SELECT e.cohort, CAST(count(*) AS BIGINT) AS n_accounts, CAST(count(k.customer_id) AS BIGINT) AS n_with_touch,
       CAST(sum(CASE WHEN coalesce(l.channel, 'N/D') <> 'N/D' THEN 1 ELSE 0 END) AS BIGINT) AS n_known_channel
FROM elig e
LEFT JOIN keys k ON e.customer_id = k.customer_id AND CAST(e.converted_at AS DATE) = k.acquired_on
LEFT JOIN latest l ON e.customer_id = l.customer_id AND CAST(e.converted_at AS DATE) = l.acquired_on
GROUP BY e.cohort
