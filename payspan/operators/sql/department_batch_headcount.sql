-- Per department and pay batch: employees paid, money and lines on voided or unknown entries.
SELECT u.Department, ed.PayBatchID,
       count(DISTINCT CASE WHEN ph.VoidedFlag = false THEN ed.EmployeeID END) AS Employees,
       CAST(sum(CASE WHEN ph.VoidedFlag = false THEN ed.TransactionAmount END) AS DECIMAL(28,2)) AS Amount,
       count(CASE WHEN ph.VoidedFlag IS NULL OR ph.VoidedFlag THEN 1 END) AS VoidedLines
FROM (SELECT DISTINCT * FROM earning_detail) ed
JOIN (SELECT DISTINCT * FROM payroll_hours) ph ON ph.PayrollHoursID = ed.PayrollID
JOIN {{_unit_departments}} u ON u.OrgStructureID = ph.OrgStructureID
GROUP BY 1, 2
