-- Non-voided earnings per employee, work year and earning code.
SELECT p.EmployeeID, e.EmployeeNumber, CAST(year(p.WorkDate) AS INTEGER) AS WorkYear, p.EarningCode,
       CAST(sum(p.TransactionAmount) AS DECIMAL(28,2)) AS Amount, count(*) AS Lines
FROM {{_paid_lines}} p LEFT JOIN employee e ON e.EmployeeId = p.EmployeeID
GROUP BY 1, 2, 3, 4
