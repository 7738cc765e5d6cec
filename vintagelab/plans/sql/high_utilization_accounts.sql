-- uses: classified_accounts
-- Eligible accounts at or above 80% of the limit on conversion day.
SELECT DISTINCT account_id, cohort, policy, pct_d0 AS util_d0 FROM elig WHERE spend_d0 * 100 >= credit_limit * 80
