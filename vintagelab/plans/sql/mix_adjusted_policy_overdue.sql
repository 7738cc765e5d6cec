-- uses: classified_accounts
-- Overdue ratios per stratum, weighted by the strata's shares of all debt.
,
known AS (
  SELECT policy, f_bureau_band AS band, f_rating AS rating, overdue30_mob3::DOUBLE AS overdue, debt_mob3::DOUBLE AS debt
  FROM elig WHERE overdue30_mob3 IS NOT NULL AND debt_mob3 IS NOT NULL
),
weights AS (SELECT band, rating, sum(debt) / (SELECT sum(debt) FROM known) AS w FROM known GROUP BY band, rating),
strata AS (
  SELECT k.policy, w.w, 100 * sum(k.overdue) / sum(k.debt) AS ratio
  FROM known k JOIN weights w ON k.band = w.band AND k.rating = w.rating
  GROUP BY k.policy, k.band, k.rating, w.w HAVING sum(k.debt) > 0
)
SELECT policy, count(*) AS n_accounts, 100 * sum(overdue) / nullif(sum(debt), 0) AS raw_overdue30,
       (SELECT sum(w * ratio) / sum(w) FROM strata s WHERE s.policy = k.policy) AS adjusted_overdue30,
       coalesce((SELECT 100 * sum(w) FROM strata s WHERE s.policy = k.policy), 0) AS covered_pct
FROM known k WHERE policy IS NOT NULL GROUP BY policy
