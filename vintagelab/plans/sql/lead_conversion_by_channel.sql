-- First contacts per month and channel, and how many converted within 30 days.
WITH ranked AS (
  SELECT customer_id, acquired_on AS since, coalesce(channel, 'N/D') AS channel,
         row_number() OVER (PARTITION BY customer_id ORDER BY acquired_on, touched_at NULLS LAST, coalesce(channel, 'N/D')) AS k
  FROM acquisition_touches
),
leads AS (
  SELECT *, since + 30 > (SELECT max(CAST(converted_at AS DATE)) FROM card_accounts) AS is_open,
         (SELECT min(CAST(converted_at AS DATE)) FROM card_accounts a
          WHERE a.customer_id = r.customer_id AND CAST(converted_at AS DATE) BETWEEN since AND since + 30) AS converted
  FROM ranked r WHERE k = 1 AND since >= DATE '2025-04-01'
)
SELECT strftime(since, '%Y-%m') AS month, channel, count(*) AS n_leads, count(*) FILTER (is_open) AS n_open,
       count(converted) FILTER (NOT is_open) AS n_converted,
       100.0 * count(converted) FILTER (NOT is_open) / nullif(count(*) FILTER (NOT is_open), 0) AS conversion_pct,
       avg(converted - since) FILTER (NOT is_open) AS mean_days
FROM leads GROUP BY ALL
