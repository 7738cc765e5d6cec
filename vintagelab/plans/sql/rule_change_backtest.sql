-- uses: classified_accounts
-- Policies by the same rules with label and pattern in upper case and the label trimmed.
,
relabelled AS (
  SELECT l.raw_group, (
    SELECT arg_min(r.label, r.rule_order) FROM policy_rules r WHERE r.rule_set = 'policy' AND (
         (r.matcher = 'equals' AND upper(trim(l.raw_group, ' ')) = upper(r.pattern))
      OR (r.matcher IN ('like', 'like_upper') AND upper(trim(l.raw_group, ' ')) LIKE upper(r.pattern))
      OR (r.matcher = 'word' AND regexp_matches(upper(trim(l.raw_group, ' ')),
            '(^|[^A-Za-z0-9_])' || regexp_escape(upper(r.pattern)) || '([^A-Za-z0-9_]|$)', 's')))) AS new_policy
  FROM labels l
)
SELECT e.cohort, e.policy AS old_policy, r.new_policy, count(*) AS n_accounts, count(DISTINCT e.raw_group) AS n_labels
FROM elig e JOIN relabelled r ON e.raw_group = r.raw_group
WHERE e.policy IS DISTINCT FROM r.new_policy GROUP BY ALL
