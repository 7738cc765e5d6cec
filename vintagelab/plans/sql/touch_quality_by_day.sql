-- Daily profile of the touch feed.
WITH t AS (SELECT customer_id, acquired_on, touched_at, coalesce(channel, 'N/D') AS ch
       FROM acquisition_touches WHERE touched_at IS NOT NULL),
mx AS (SELECT customer_id, acquired_on, max(touched_at) AS touched_at FROM t GROUP BY customer_id, acquired_on),
newest AS (
  SELECT t.customer_id, t.acquired_on, t.touched_at, count(DISTINCT t.ch) AS n_channels, min(t.ch) AS channel
  FROM t JOIN mx ON t.customer_id = mx.customer_id AND t.acquired_on = mx.acquired_on AND t.touched_at = mx.touched_at
  GROUP BY t.customer_id, t.acquired_on, t.touched_at
),
daily AS (
  SELECT acquired_on, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT event_id) AS BIGINT) AS n_events,
         CAST(sum(CASE WHEN touched_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_time,
         CAST(sum(CASE WHEN channel IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null_channel,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS n_keys
  FROM acquisition_touches GROUP BY acquired_on
),
tied AS (SELECT acquired_on, count(*) AS n FROM newest WHERE n_channels >= 2 GROUP BY acquired_on)
SELECT d.acquired_on, d.n_rows, d.n_events, d.n_null_time, d.n_null_channel, d.n_keys,
       CAST(coalesce(tied.n, 0) AS BIGINT) AS n_tied_keys
FROM daily d LEFT JOIN tied ON d.acquired_on = tied.acquired_on
