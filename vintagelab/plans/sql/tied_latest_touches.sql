-- Customer-days whose newest time carries several distinct channels.
WITH t AS (SELECT customer_id, acquired_on, touched_at, coalesce(channel, 'N/D') AS ch
       FROM acquisition_touches WHERE touched_at IS NOT NULL),
mx AS (SELECT customer_id, acquired_on, max(touched_at) AS touched_at FROM t GROUP BY customer_id, acquired_on),
newest AS (
  SELECT t.customer_id, t.acquired_on, t.touched_at, count(DISTINCT t.ch) AS n_channels, min(t.ch) AS channel
  FROM t JOIN mx ON t.customer_id = mx.customer_id AND t.acquired_on = mx.acquired_on AND t.touched_at = mx.touched_at
  GROUP BY t.customer_id, t.acquired_on, t.touched_at
)
SELECT customer_id, acquired_on, touched_at, CAST(n_channels AS BIGINT) AS n_channels, channel FROM newest WHERE n_channels >= 2
