-- uses: classified_accounts
-- Eligible conversion rows (repeats kept) with their cohort.
SELECT account_id, customer_id, converted_at, cohort FROM elig
