-- uses: classified_accounts
-- Share of rows with any overdue balance at month on book 1, 2 and 3.
SELECT cohort,
       round(100.0 * sum(CASE WHEN overdue6_mob1 > 0 THEN 1 ELSE 0 END) / nullif(count(overdue6_mob1), 0), 2) AS pct_over6_mob1,
       round(100.0 * sum(CASE WHEN overdue15_mob2 > 0 THEN 1 ELSE 0 END) / nullif(count(overdue15_mob2), 0), 2) AS pct_over15_mob2,
       round(100.0 * sum(CASE WHEN overdue30_mob3 > 0 THEN 1 ELSE 0 END) / nullif(count(overdue30_mob3), 0), 2) AS pct_over30_mob3,
       CAST(count(overdue30_mob3) AS BIGINT) AS n_mob3
FROM elig GROUP BY cohort
