-- Validation status and copy count of every account.
SELECT account_id,
       CASE WHEN CAST(min(converted_at) AS DATE) < DATE '2025-04-01' THEN 'before_start'
            WHEN min(credit_limit) IS NULL THEN 'limit_missing'
            WHEN min(credit_limit) <= 0 THEN 'limit_not_positive'
            ELSE 'ok' END AS status,
       CAST(count(*) AS BIGINT) AS copies
FROM card_accounts GROUP BY account_id
