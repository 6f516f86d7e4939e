-- Wage journal money inside and outside the report's org sets, per check year.
SELECT CAST(year(b.CheckDate) AS INTEGER) AS CheckYear, pj.OrgSetID IN (102, 157, 158, 164, 176, 177, 494) AS InReportSets,
       CAST(sum(pj.TransactionAmount) AS DECIMAL(28,2)) AS Amount, count(*) AS Lines
FROM payroll_journal pj
JOIN (SELECT DISTINCT PayBatchID, CheckDate FROM pay_batch WHERE CheckDate IS NOT NULL) b USING (PayBatchID)
WHERE pj.PayrollTypeID = 1
GROUP BY 1, 2
