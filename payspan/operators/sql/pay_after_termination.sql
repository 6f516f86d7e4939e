-- Non-voided earning lines worked after the employee's termination date.
SELECT p.EmployeeID, p.PayBatchID, e.TerminationDate, count(*) AS Lines,
       CAST(sum(p.TransactionAmount) AS DECIMAL(28,2)) AS Amount, min(p.WorkDate) AS FirstWorkDate, max(p.WorkDate) AS LastWorkDate
FROM {{_paid_lines}} p JOIN employee e ON e.EmployeeId = p.EmployeeID
WHERE e.TerminationDate IS NOT NULL AND CAST(p.WorkDate AS DATE) > CAST(e.TerminationDate AS DATE)
GROUP BY 1, 2, 3
