-- Both branches of the yearly report before their union, with Branch and Department kept.
WITH daily AS (
    SELECT * FROM {{wages_by_work_day}} w
    WHERE lower(rtrim(w.Department)) IN (SELECT lower(rtrim(x)) FROM (VALUES {departments_rows}) v(x))
      AND EXISTS (SELECT 1 FROM {{batches_with_hanging_dates}} h
                  WHERE h.PayBatchID = w.PayBatchID AND h.WorkDate = w.WorkDate)
),
batch AS (
    SELECT * FROM {{wages_by_batch}} w
    WHERE lower(rtrim(w.Department)) IN (SELECT lower(rtrim(x)) FROM (VALUES {departments_rows}) v(x))
      AND w.PayBatchID IN (SELECT PayBatchID FROM {{batches_by_year}})
)
SELECT 'daily' AS Branch, Department, GLAccount AS Account, EmployeeNumber, EmployeeName,
       SumTransactionAmount AS Wages,
       {pay_period:CheckStart} || ' - ' || {pay_period:CheckEnd} AS PayPeriod
FROM daily
UNION ALL
SELECT 'batch' AS Branch, Department, Account, EmployeeNumber, EmployeeName, TransactionAmount AS Wages,
       {pay_period:StartDate} || ' - ' || {pay_period:EndDate} AS PayPeriod
FROM batch
