-- Employees, money and lines per batch and check.
SELECT PayBatchID, SeparateCheckID, count(DISTINCT EmployeeID) AS Employees,
       CAST(sum(TransactionAmount) AS DECIMAL(28,2)) AS Amount, count(*) AS Lines
FROM (SELECT DISTINCT * FROM earning_detail)
GROUP BY 1, 2
