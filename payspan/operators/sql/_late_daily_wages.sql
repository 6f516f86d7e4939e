-- Earning lines in the year's report whose time entry was entered after its last stored run.
SELECT e.EarningDetailID, d.PayrollID, e.TransactionAmount
FROM {{employee_hours_detail}} e
JOIN (SELECT DISTINCT EarningDetailID, PayrollID FROM earning_detail) d ON d.EarningDetailID = e.EarningDetailID
JOIN (SELECT DISTINCT PayrollHoursID, EnteredAt FROM payroll_hours) h ON h.PayrollHoursID = d.PayrollID
WHERE lower(rtrim(e.Department)) IN (SELECT lower(rtrim(x)) FROM (VALUES {departments_rows}) v(x))
  AND EXISTS (SELECT 1 FROM {{batches_with_hanging_dates}} b
              WHERE b.PayBatchID = e.PayBatchID AND b.WorkDate = CAST(CAST(e.WorkDate AS DATE) AS TIMESTAMP))
  AND h.EnteredAt > (SELECT max(RunAt) FROM report_run WHERE ReportYear = {year})
