-- Non-voided entries of checked batches that no earning line names.
SELECT ph.EmployeeID, ph.PayBatchID, count(*) AS Entries, CAST(sum(ph.HoursWorked) AS DECIMAL(28,2)) AS Hours
FROM (SELECT DISTINCT * FROM payroll_hours) ph
WHERE ph.VoidedFlag = false
  AND ph.PayBatchID IN (SELECT PayBatchID FROM pay_batch WHERE CheckDate IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM earning_detail ed WHERE ed.PayrollID = ph.PayrollHoursID)
GROUP BY 1, 2
