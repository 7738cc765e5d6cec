-- uses: classified_accounts
-- Segment of every account.
SELECT DISTINCT account_id, segment FROM acct
