-- Purchases up to N days after each customer's first one.
WITH bought AS (
  SELECT o_custkey AS customer_id, CAST(o_orderdate AS DATE) AS day, o_totalprice AS amount
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
firsts AS (SELECT customer_id, min(day) AS converted_on FROM bought GROUP BY customer_id)
SELECT f.customer_id, f.converted_on,
         CASE WHEN converted_on + 0 <= last THEN coalesce(sum(amount) FILTER (day <= converted_on + 0), 0) END AS spend_d0,
         CASE WHEN converted_on + 3 <= last THEN coalesce(sum(amount) FILTER (day <= converted_on + 3), 0) END AS spend_d3,
         CASE WHEN converted_on + 7 <= last THEN coalesce(sum(amount) FILTER (day <= converted_on + 7), 0) END AS spend_d7,
         CASE WHEN converted_on + 14 <= last THEN coalesce(sum(amount) FILTER (day <= converted_on + 14), 0) END AS spend_d14,
         CASE WHEN converted_on + 30 <= last THEN coalesce(sum(amount) FILTER (day <= converted_on + 30), 0) END AS spend_d30
  FROM firsts f JOIN bought b ON b.customer_id = f.customer_id CROSS JOIN (SELECT max(day) AS last FROM bought)
  GROUP BY f.customer_id, f.converted_on, last
