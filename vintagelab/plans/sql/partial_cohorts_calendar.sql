-- Cohorts incomplete on 2026-05-10 by the calendar rule.
WITH c AS (SELECT DISTINCT strftime(converted_at, '%Y-%m') AS cohort FROM card_accounts)
SELECT cohort,
       cohort = strftime(DATE '2026-05-10', '%Y-%m')
       OR (day(DATE '2026-05-10') < 15 AND cohort = strftime(DATE '2026-05-10' - INTERVAL 1 MONTH, '%Y-%m')) AS is_partial
FROM c
