-- Posted journal money per pay year, payroll type and org set.
SELECT b.PayYear, pj.PayrollTypeID, pj.OrgSetID, CAST(sum(pj.TransactionAmount) AS DECIMAL(28,2)) AS Amount,
       count(*) AS Lines, count(DISTINCT pj.EmployeeID) AS Employees
FROM payroll_journal pj JOIN (SELECT DISTINCT PayBatchID, PayYear FROM pay_batch) b USING (PayBatchID)
GROUP BY 1, 2, 3
