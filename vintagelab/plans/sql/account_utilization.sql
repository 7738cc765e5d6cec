-- uses: classified_accounts
-- Per-account utilization and 80% flags, positive limits only.
SELECT DISTINCT account_id, pct_d0 AS util_d0, pct_d3 AS util_d3, pct_d7 AS util_d7, pct_d14 AS util_d14, pct_d30 AS util_d30, hit_d0 AS high_d0, hit_d7 AS high_d7, hit_d30 AS high_d30 FROM acct_u WHERE credit_limit > 0
