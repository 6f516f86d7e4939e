-- Building block: distinct earning lines on distinct non-voided time entries with a work date.
SELECT ed.EarningDetailID, ed.PayrollID, ed.EmployeeID, ed.PayBatchID, ed.SeparateCheckID, ed.GLAccountID,
       ed.EarningCode, ed.TransactionAmount, ph.OrgStructureID, ph.WorkDate, ph.HoursWorked
FROM (SELECT DISTINCT * FROM earning_detail) ed
JOIN (SELECT DISTINCT * FROM payroll_hours) ph ON ph.PayrollHoursID = ed.PayrollID
WHERE ph.VoidedFlag = false AND ph.WorkDate IS NOT NULL
