-- uses: classified_accounts
-- Eligible rows per cohort with each horizon observed.
SELECT cohort, CAST(count(*) AS BIGINT) AS n_accounts, CAST(count(spend_d30) AS BIGINT) AS n_spend_d30,
       CAST(count(debt_mob1) AS BIGINT) AS n_debt_mob1, CAST(count(debt_mob2) AS BIGINT) AS n_debt_mob2,
       CAST(count(debt_mob3) AS BIGINT) AS n_debt_mob3
FROM elig GROUP BY cohort
