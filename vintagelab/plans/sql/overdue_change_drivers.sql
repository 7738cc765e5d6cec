-- uses: classified_accounts
-- Each month against the one before: changes of the policies' shares of debt, and of their own ratios.
,
cells AS (
  SELECT cohort, coalesce(policy, chr(0)) AS policy, sum(overdue30_mob3)::DOUBLE AS o, sum(debt_mob3)::DOUBLE AS d
  FROM elig WHERE overdue30_mob3 IS NOT NULL AND debt_mob3 IS NOT NULL GROUP BY ALL
),
totals AS (SELECT cohort, sum(o) AS o, sum(d) AS d FROM cells GROUP BY cohort HAVING sum(d) > 0),
months AS (
  SELECT t.cohort, b.cohort AS before, t.d AS td, b.d AS bd, 100 * t.o / t.d AS tr, 100 * b.o / b.d AS br
  FROM totals t JOIN totals b ON b.cohort = strftime(CAST(t.cohort || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
),
sides AS (
  SELECT m.*, p.policy, coalesce(n.d, 0) / td AS s1, coalesce(l.d, 0) / bd AS s0,
         coalesce(100 * n.o / n.d, 100 * l.o / l.d) AS r1, coalesce(100 * l.o / l.d, 100 * n.o / n.d) AS r0
  FROM months m CROSS JOIN (SELECT DISTINCT policy FROM cells) p
  LEFT JOIN cells n ON n.cohort = m.cohort AND n.policy = p.policy AND n.d > 0
  LEFT JOIN cells l ON l.cohort = m.before AND l.policy = p.policy AND l.d > 0
  WHERE n.d IS NOT NULL OR l.d IS NOT NULL
)
SELECT cohort, nullif(policy, chr(0)) AS policy, (s1 - s0) * ((r1 + r0) / 2 - (tr + br) / 2) AS mix_effect,
       (r1 - r0) * (s1 + s0) / 2 AS rate_effect, tr - br AS total_change
FROM sides
