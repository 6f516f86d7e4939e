-- Entries entered after their batch's check date, or worked before the paying batch's period.
WITH x AS (
    SELECT ph.PayrollHoursID, ph.EmployeeID, ph.PayBatchID, ph.WorkDate, ph.EnteredAt, b.CheckDate,
           coalesce(ph.EnteredAt > b.CheckDate, false) AS EnteredLate,
           coalesce(ph.WorkDate < b.StartDate, false) AS PaidLater
    FROM (SELECT DISTINCT * FROM payroll_hours) ph
    JOIN (SELECT DISTINCT PayBatchID, StartDate, CheckDate FROM pay_batch) b USING (PayBatchID)
    WHERE ph.WorkDate IS NOT NULL
)
SELECT PayrollHoursID, EmployeeID, PayBatchID, WorkDate, EnteredLate, PaidLater,
       CASE WHEN EnteredLate THEN CAST(floor((epoch(EnteredAt) - epoch(CheckDate)) / 86400) AS INTEGER) END AS DaysLate
FROM x WHERE EnteredLate OR PaidLater
