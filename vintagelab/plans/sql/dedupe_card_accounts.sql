-- One row per account, all columns.
SELECT DISTINCT * FROM card_accounts
