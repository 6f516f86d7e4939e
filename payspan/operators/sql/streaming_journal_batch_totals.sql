-- Posted totals per pay batch and payroll type over distinct journal lines.
SELECT PayBatchID, PayrollTypeID, CAST(sum(TransactionAmount) AS DECIMAL(28,2)) AS Amount, count(*) AS Lines,
       max(PostedAt) AS LastPostedAt
FROM (SELECT DISTINCT * FROM payroll_journal)
GROUP BY 1, 2
