-- Cohorts flagged partial by an explicit list.
WITH c AS (SELECT DISTINCT strftime(converted_at, '%Y-%m') AS cohort FROM card_accounts)
SELECT cohort, cohort IN ('2026-04', '2026-05') AS is_partial FROM c
