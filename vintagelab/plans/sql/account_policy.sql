-- uses: classified_accounts
-- First matching policy and its rank for every account.
SELECT DISTINCT account_id, policy, rule_order FROM acct
