-- Posted wage journal totals against non-voided and bonus earnings, where they differ.
WITH posted AS (
    SELECT EmployeeID, PayBatchID, GLAccountID, CAST(sum(TransactionAmount) AS DECIMAL(28,2)) AS Posted
    FROM payroll_journal WHERE PayrollTypeID = 1 GROUP BY 1, 2, 3
),
earned AS (
    SELECT ed.EmployeeID, ed.PayBatchID, ed.GLAccountID, CAST(sum(ed.TransactionAmount) AS DECIMAL(28,2)) AS Earned
    FROM (SELECT DISTINCT * FROM earning_detail) ed
    WHERE ed.PayrollID IS NULL
       OR EXISTS (SELECT 1 FROM payroll_hours ph WHERE ph.PayrollHoursID = ed.PayrollID AND ph.VoidedFlag = false)
    GROUP BY 1, 2, 3
)
SELECT coalesce(p.EmployeeID, e.EmployeeID) AS EmployeeID, coalesce(p.PayBatchID, e.PayBatchID) AS PayBatchID,
       coalesce(p.GLAccountID, e.GLAccountID) AS GLAccountID, p.Posted, e.Earned,
       CAST(coalesce(p.Posted, 0) - coalesce(e.Earned, 0) AS DECIMAL(29,2)) AS Difference
FROM posted p FULL OUTER JOIN earned e
  ON p.EmployeeID = e.EmployeeID AND p.PayBatchID = e.PayBatchID AND p.GLAccountID = e.GLAccountID
WHERE p.EmployeeID IS NULL OR e.EmployeeID IS NULL OR p.Posted IS DISTINCT FROM e.Earned
