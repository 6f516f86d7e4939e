-- Non-voided wages, hours (each entry once) and employees per department and work year.
WITH l AS (SELECT p.*, u.Department FROM {{_paid_lines}} p JOIN {{_unit_departments}} u USING (OrgStructureID)),
e AS (SELECT DISTINCT PayrollID, Department, WorkDate, HoursWorked FROM l)
SELECT w.Department, w.WorkYear, w.Wages, h.Hours, w.Employees
FROM (SELECT Department, CAST(year(WorkDate) AS INTEGER) AS WorkYear,
             CAST(sum(TransactionAmount) AS DECIMAL(28,2)) AS Wages, count(DISTINCT EmployeeID) AS Employees
      FROM l GROUP BY 1, 2) w
JOIN (SELECT Department, CAST(year(WorkDate) AS INTEGER) AS WorkYear, CAST(sum(HoursWorked) AS DECIMAL(28,2)) AS Hours
      FROM e GROUP BY 1, 2) h USING (Department, WorkYear)
