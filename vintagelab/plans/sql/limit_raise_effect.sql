-- uses: classified_accounts
-- Accounts with raised limits against those with unchanged ones, cohort by cohort.
,
once AS (SELECT DISTINCT ON (account_id) * FROM elig WHERE policy IN ('tier_group_raise', 'tier_group_hold')),
outcomes AS (
  SELECT cohort, policy = 'tier_group_raise' AS raised, unnest([
    {'outcome': 'credit_limit', 'v': credit_limit::DOUBLE}, {'outcome': 'spend_d30', 'v': spend_d30::DOUBLE},
    {'outcome': 'debt_mob3', 'v': debt_mob3::DOUBLE}, {'outcome': 'util_d30', 'v': 100 * spend_d30::DOUBLE / credit_limit::DOUBLE},
    {'outcome': 'overdue30', 'v': CASE WHEN overdue30_mob3 > 0 THEN 100.0 WHEN overdue30_mob3 <= 0 THEN 0.0 END::DOUBLE}], recursive := true)
  FROM once
),
cohorts AS (
  SELECT outcome, cohort, count(v) FILTER (raised) AS nr, count(v) FILTER (NOT raised) AS nh,
         avg(v) FILTER (raised) - avg(v) FILTER (NOT raised) AS gap,
         var_samp(v) FILTER (raised) / count(v) FILTER (raised) + var_samp(v) FILTER (NOT raised) / nullif(count(v) FILTER (NOT raised), 0) AS e
  FROM outcomes WHERE v IS NOT NULL GROUP BY ALL HAVING nr >= 2 AND nh >= 2
),
weighted AS (SELECT *, nr / sum(nr) OVER (PARTITION BY outcome) AS w FROM cohorts)
SELECT o.outcome, CAST(coalesce(sum(nh), 0) AS BIGINT) AS n_hold, CAST(coalesce(sum(nr), 0) AS BIGINT) AS n_raise, sum(w * gap) AS difference,
       sum(w * gap) - 1.96 * sqrt(sum(w * w * e)) AS ci_low, sum(w * gap) + 1.96 * sqrt(sum(w * w * e)) AS ci_high
FROM (SELECT unnest(['credit_limit', 'spend_d30', 'debt_mob3', 'util_d30', 'overdue30']) AS outcome) o
LEFT JOIN weighted w ON w.outcome = o.outcome GROUP BY o.outcome
