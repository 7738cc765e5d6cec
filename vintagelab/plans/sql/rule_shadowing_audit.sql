-- uses: classified_accounts
-- Accounts per (winning rule, later matching rule).
, acc AS (SELECT DISTINCT account_id, raw_group FROM card_accounts),
mr AS (SELECT DISTINCT a.account_id, h.rule_order, h.label
       FROM acc a JOIN label_hits h ON a.raw_group = h.raw_group AND h.rule_set = 'policy'),
w AS (SELECT account_id, min(rule_order) AS wo FROM mr GROUP BY account_id)
SELECT wl.label AS winner, s.label AS shadowed, CAST(count(*) AS BIGINT) AS n_accounts
FROM w
JOIN mr wl ON wl.account_id = w.account_id AND wl.rule_order = w.wo
JOIN mr s ON s.account_id = w.account_id AND s.rule_order > w.wo
GROUP BY wl.label, s.label
