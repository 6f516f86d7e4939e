-- Daily non-voided wages per department over distinct earning lines: what the stream must converge to.
SELECT u.Department, CAST(CAST(ph.WorkDate AS DATE) AS TIMESTAMP) AS WorkDay,
       CAST(sum(ed.TransactionAmount) AS DECIMAL(28,2)) AS Wages, count(*) AS Lines
FROM (SELECT DISTINCT EarningDetailID, PayrollID, TransactionAmount FROM earning_detail) ed
JOIN (SELECT DISTINCT * FROM payroll_hours) ph ON ph.PayrollHoursID = ed.PayrollID
JOIN {{_unit_departments}} u ON u.OrgStructureID = ph.OrgStructureID
WHERE ph.VoidedFlag = false AND ph.WorkDate IS NOT NULL
GROUP BY 1, 2
