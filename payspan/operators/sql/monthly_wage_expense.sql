-- Wages, hours (each entry once) and lines per department and work month.
WITH l AS (SELECT p.*, u.Department, date_trunc('month', p.WorkDate) AS Month
           FROM {{_paid_lines}} p JOIN {{_unit_departments}} u USING (OrgStructureID)),
e AS (SELECT DISTINCT PayrollID, Department, Month, HoursWorked FROM l)
SELECT w.Department, CAST(w.Month AS TIMESTAMP) AS Month, w.Wages, h.Hours, w.Lines
FROM (SELECT Department, Month, CAST(sum(TransactionAmount) AS DECIMAL(28,2)) AS Wages, count(*) AS Lines
      FROM l GROUP BY 1, 2) w
JOIN (SELECT Department, Month, CAST(sum(HoursWorked) AS DECIMAL(28,2)) AS Hours FROM e GROUP BY 1, 2) h
  USING (Department, Month)
