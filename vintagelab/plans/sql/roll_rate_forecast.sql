-- uses: classified_accounts
-- Balances at month 3, projected row by row from the latest month known.
,
rates AS (
  SELECT segment,
         sum(overdue15_mob2) FILTER (overdue6_mob1 IS NOT NULL)::DOUBLE / nullif(sum(overdue6_mob1) FILTER (overdue15_mob2 IS NOT NULL), 0)::DOUBLE AS o12,
         sum(overdue30_mob3) FILTER (overdue15_mob2 IS NOT NULL)::DOUBLE / nullif(sum(overdue15_mob2) FILTER (overdue30_mob3 IS NOT NULL), 0)::DOUBLE AS o23,
         sum(debt_mob2) FILTER (debt_mob1 IS NOT NULL)::DOUBLE / nullif(sum(debt_mob1) FILTER (debt_mob2 IS NOT NULL), 0)::DOUBLE AS d12,
         sum(debt_mob3) FILTER (debt_mob2 IS NOT NULL)::DOUBLE / nullif(sum(debt_mob2) FILTER (debt_mob3 IS NOT NULL), 0)::DOUBLE AS d23
  FROM elig GROUP BY segment
),
projected AS (
  SELECT e.cohort, e.segment, overdue30_mob3,
         coalesce(overdue30_mob3::DOUBLE, overdue15_mob2::DOUBLE * o23, overdue6_mob1::DOUBLE * o12 * o23) AS overdue,
         coalesce(debt_mob3::DOUBLE, debt_mob2::DOUBLE * d23, debt_mob1::DOUBLE * d12 * d23) AS debt
  FROM elig e JOIN rates r ON e.segment = r.segment
)
SELECT cohort, segment, count(*) AS n_accounts, count(overdue30_mob3) AS n_observed,
       100 * sum(overdue) / nullif(sum(debt), 0) AS expected_overdue30
FROM projected GROUP BY cohort, segment
