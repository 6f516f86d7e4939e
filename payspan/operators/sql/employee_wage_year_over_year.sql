-- Yearly non-voided earnings per employee against the previous calendar year.
WITH y AS (
    SELECT EmployeeID, CAST(year(WorkDate) AS INTEGER) AS WorkYear, CAST(sum(TransactionAmount) AS DECIMAL(28,2)) AS Amount
    FROM {{_paid_lines}} GROUP BY 1, 2
)
SELECT c.EmployeeID, c.WorkYear, c.Amount, p.Amount AS PriorAmount,
       CAST(c.Amount - p.Amount AS DECIMAL(29,2)) AS Change,
       CASE WHEN p.Amount <> 0 THEN CAST(c.Amount - p.Amount AS DOUBLE) / CAST(p.Amount AS DOUBLE) END AS ChangeRatio
FROM y c LEFT JOIN y p ON p.EmployeeID = c.EmployeeID AND p.WorkYear = c.WorkYear - 1
