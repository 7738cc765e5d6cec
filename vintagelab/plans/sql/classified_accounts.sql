-- Shared CTEs: every card_accounts row with cohort, segment, policy, filled
-- dimensions, utilization (p18_dN: percent x 10^18, rounded half away from
-- zero) and 80% hits; `elig` keeps the rows on or
-- after 2025-04-01 with a positive limit (repeats kept).
WITH labels AS (
  SELECT DISTINCT raw_group FROM card_accounts
),
label_hits AS (
  SELECT l.raw_group, r.rule_set, r.rule_order, r.label
  FROM labels l
  JOIN policy_rules r
    ON l.raw_group IS NOT NULL AND (
         (r.matcher = 'equals' AND l.raw_group = r.pattern)
      OR (r.matcher = 'like' AND l.raw_group LIKE r.pattern)
      OR (r.matcher = 'like_upper' AND upper(l.raw_group) LIKE r.pattern)
      OR (r.matcher = 'word' AND regexp_matches(
            l.raw_group, '(^|[^A-Za-z0-9_])' || regexp_escape(r.pattern) || '([^A-Za-z0-9_]|$)', 's'))
    )
),
label_class AS (
  SELECT l.raw_group,
         coalesce((SELECT arg_min(h.label, h.rule_order) FROM label_hits h
                   WHERE h.raw_group = l.raw_group AND h.rule_set = 'segment'), 'full') AS segment,
         (SELECT arg_min(h.label, h.rule_order) FROM label_hits h
          WHERE h.raw_group = l.raw_group AND h.rule_set = 'policy') AS policy,
         (SELECT CAST(min(h.rule_order) AS INTEGER) FROM label_hits h
          WHERE h.raw_group = l.raw_group AND h.rule_set = 'policy') AS rule_order
  FROM labels l
),
acct AS (
  SELECT a.*,
         strftime(a.converted_at, '%Y-%m') AS cohort,
         c.segment, c.policy, c.rule_order,
         coalesce(a.bureau_band, 'N/D') AS f_bureau_band,
         coalesce(a.rating, 'S/R') AS f_rating,
         coalesce(a.app_active, 'N/D') AS f_app_active,
         coalesce(a.is_seller, 'N/D') AS f_is_seller,
         coalesce(a.socio_tier, 'N/D') AS f_socio_tier,
         CASE WHEN a.credit_limit <> 0 THEN sign(a.spend_d0) * ((2 * abs(CAST(a.spend_d0 * 100 AS HUGEINT)) * CAST('100000000000000000000' AS HUGEINT)
              + abs(CAST(a.credit_limit * 100 AS HUGEINT))) // (2 * abs(CAST(a.credit_limit * 100 AS HUGEINT)))) * sign(a.credit_limit) END AS p18_d0,
         CASE WHEN a.credit_limit <> 0 THEN sign(a.spend_d3) * ((2 * abs(CAST(a.spend_d3 * 100 AS HUGEINT)) * CAST('100000000000000000000' AS HUGEINT)
              + abs(CAST(a.credit_limit * 100 AS HUGEINT))) // (2 * abs(CAST(a.credit_limit * 100 AS HUGEINT)))) * sign(a.credit_limit) END AS p18_d3,
         CASE WHEN a.credit_limit <> 0 THEN sign(a.spend_d7) * ((2 * abs(CAST(a.spend_d7 * 100 AS HUGEINT)) * CAST('100000000000000000000' AS HUGEINT)
              + abs(CAST(a.credit_limit * 100 AS HUGEINT))) // (2 * abs(CAST(a.credit_limit * 100 AS HUGEINT)))) * sign(a.credit_limit) END AS p18_d7,
         CASE WHEN a.credit_limit <> 0 THEN sign(a.spend_d14) * ((2 * abs(CAST(a.spend_d14 * 100 AS HUGEINT)) * CAST('100000000000000000000' AS HUGEINT)
              + abs(CAST(a.credit_limit * 100 AS HUGEINT))) // (2 * abs(CAST(a.credit_limit * 100 AS HUGEINT)))) * sign(a.credit_limit) END AS p18_d14,
         CASE WHEN a.credit_limit <> 0 THEN sign(a.spend_d30) * ((2 * abs(CAST(a.spend_d30 * 100 AS HUGEINT)) * CAST('100000000000000000000' AS HUGEINT)
              + abs(CAST(a.credit_limit * 100 AS HUGEINT))) // (2 * abs(CAST(a.credit_limit * 100 AS HUGEINT)))) * sign(a.credit_limit) END AS p18_d30,
         CASE WHEN a.spend_d0 * 100 >= a.credit_limit * 80 THEN 1 ELSE 0 END AS hit_d0,
         CASE WHEN a.spend_d7 * 100 >= a.credit_limit * 80 THEN 1 ELSE 0 END AS hit_d7,
         CASE WHEN a.spend_d30 * 100 >= a.credit_limit * 80 THEN 1 ELSE 0 END AS hit_d30
  FROM card_accounts a
  LEFT JOIN label_class c ON a.raw_group IS NOT DISTINCT FROM c.raw_group
),
acct_u AS (
  SELECT *,
         CAST(p18_d0 AS DOUBLE) / 1e18 AS pct_d0,
         CAST(p18_d3 AS DOUBLE) / 1e18 AS pct_d3,
         CAST(p18_d7 AS DOUBLE) / 1e18 AS pct_d7,
         CAST(p18_d14 AS DOUBLE) / 1e18 AS pct_d14,
         CAST(p18_d30 AS DOUBLE) / 1e18 AS pct_d30
  FROM acct
),
elig AS (
  SELECT * FROM acct_u
  WHERE CAST(converted_at AS DATE) >= DATE '2025-04-01' AND credit_limit > 0
)
