-- Customers with at least two distinct accounts.
SELECT customer_id, CAST(count(DISTINCT account_id) AS BIGINT) AS n_accounts,
       strftime(min(converted_at), '%Y-%m') AS first_cohort, strftime(max(converted_at), '%Y-%m') AS last_cohort
FROM card_accounts GROUP BY customer_id HAVING count(DISTINCT account_id) >= 2
