-- Premium (OT, DIFF, HOL) share of each department's non-voided wages per work month.
WITH l AS (SELECT p.*, u.Department FROM {{_paid_lines}} p JOIN {{_unit_departments}} u USING (OrgStructureID))
SELECT Department, CAST(date_trunc('month', WorkDate) AS TIMESTAMP) AS Month,
       CAST(sum(TransactionAmount) AS DECIMAL(28,2)) AS Wages,
       CAST(coalesce(sum(CASE WHEN EarningCode IN ('OT', 'DIFF', 'HOL') THEN TransactionAmount END), 0) AS DECIMAL(28,2)) AS PremiumWages,
       CASE WHEN sum(TransactionAmount) <> 0
            THEN CAST(coalesce(sum(CASE WHEN EarningCode IN ('OT', 'DIFF', 'HOL') THEN TransactionAmount END), 0) AS DOUBLE)
                 / CAST(sum(TransactionAmount) AS DOUBLE) END AS PremiumShare
FROM l GROUP BY 1, 2
