-- Per cohort: distinct accounts, those loaded over 7 days late, largest whole-day delay.
WITH acc AS (SELECT DISTINCT account_id, converted_at, loaded_at FROM card_accounts)
SELECT strftime(converted_at, '%Y-%m') AS cohort, CAST(count(*) AS BIGINT) AS n_accounts,
       CAST(sum(CASE WHEN epoch_us(loaded_at) - epoch_us(converted_at) > 7 * 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       CAST(max(floor((epoch_us(loaded_at) - epoch_us(converted_at)) / 86400000000.0)) AS INTEGER) AS max_delay_days
FROM acc GROUP BY 1
