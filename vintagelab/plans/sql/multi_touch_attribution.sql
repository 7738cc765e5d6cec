-- Every conversion shares one credit equally among the touches of its customer's last 30 days.
WITH events AS (
  SELECT customer_id, acquired_on, coalesce(channel, 'N/D') AS channel, coalesce(touched_at, TIMESTAMP '0001-01-01') AS at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS copy FROM acquisition_touches)
  WHERE copy = 1
),
conversions AS (
  SELECT row_number() OVER () AS id, customer_id, CAST(converted_at AS DATE) AS day, strftime(converted_at, '%Y-%m') AS cohort
  FROM card_accounts WHERE CAST(converted_at AS DATE) >= DATE '2025-04-01' AND credit_limit > 0
),
touched AS (
  SELECT c.id, c.cohort, coalesce(e.channel, 'N/D') AS channel, 1.0 / count(*) OVER (PARTITION BY c.id) AS share
  FROM conversions c LEFT JOIN events e ON e.customer_id = c.customer_id AND e.acquired_on BETWEEN c.day - 29 AND c.day
),
last_touch AS (
  SELECT c.id, c.cohort, coalesce((
    SELECT first(coalesce(t.channel, 'N/D') ORDER BY t.touched_at DESC NULLS LAST, coalesce(t.channel, 'N/D'))
    FROM acquisition_touches t WHERE t.customer_id = c.customer_id AND t.acquired_on = c.day), 'N/D') AS channel
  FROM conversions c
)
SELECT coalesce(m.cohort, l.cohort) AS cohort, coalesce(m.channel, l.channel) AS channel,
       coalesce(credit, 0) AS credit, coalesce(n, 0) AS last_touch_accounts
FROM (SELECT cohort, channel, CAST(sum(share) AS DOUBLE) AS credit FROM touched GROUP BY ALL) m
FULL JOIN (SELECT cohort, channel, count(*) AS n FROM last_touch GROUP BY ALL) l ON l.cohort = m.cohort AND l.channel = m.channel
