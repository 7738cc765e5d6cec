-- Channel of each account's newest same-day touch, else N/D.
WITH latest AS (
  SELECT customer_id, acquired_on, touched_at, channel FROM (
    SELECT customer_id, acquired_on, touched_at, coalesce(channel, 'N/D') AS channel,
           row_number() OVER (PARTITION BY customer_id, acquired_on
                              ORDER BY touched_at DESC NULLS LAST, coalesce(channel, 'N/D') ASC) AS rn
    FROM acquisition_touches) t
  WHERE rn = 1
),
acc AS (SELECT DISTINCT account_id, customer_id, CAST(converted_at AS DATE) AS conv_day FROM card_accounts)
SELECT a.account_id, coalesce(l.channel, 'N/D') AS channel
FROM acc a LEFT JOIN latest l ON a.customer_id = l.customer_id AND a.conv_day = l.acquired_on
