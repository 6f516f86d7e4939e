-- One alert per distinct time entry entered after its paying batch's check date.
SELECT DISTINCT ph.PayrollHoursID, ph.EmployeeID, ph.PayBatchID, ph.EnteredAt,
       CAST(floor((epoch(ph.EnteredAt) - epoch(b.CheckDate)) / 86400) AS INTEGER) AS DaysLate
FROM payroll_hours ph
JOIN (SELECT DISTINCT PayBatchID, CheckDate FROM pay_batch WHERE CheckDate IS NOT NULL) b USING (PayBatchID)
WHERE ph.EnteredAt > b.CheckDate
