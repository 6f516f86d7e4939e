-- Each department's share of its work year's total wages.
WITH d AS (SELECT Department, WorkYear, Wages FROM {{department_annual_totals}})
SELECT Department, WorkYear, Wages, CAST(sum(Wages) OVER (PARTITION BY WorkYear) AS DECIMAL(28,2)) AS YearTotal,
       CASE WHEN sum(Wages) OVER (PARTITION BY WorkYear) <> 0
            THEN CAST(Wages AS DOUBLE) / CAST(sum(Wages) OVER (PARTITION BY WorkYear) AS DOUBLE) END AS Share
FROM d
