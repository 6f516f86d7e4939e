-- Non-voided earnings of year-crossing regular batches, split by work year.
SELECT b.PayBatchID, b.BatchNumber, CAST(year(p.WorkDate) AS INTEGER) AS WorkYear,
       CAST(sum(p.TransactionAmount) AS DECIMAL(28,2)) AS Amount, CAST(sum(p.HoursWorked) AS DECIMAL(28,2)) AS Hours,
       count(*) AS Lines
FROM (SELECT DISTINCT PayBatchID, BatchNumber FROM pay_batch
      WHERE BatchNumber > 19999999 AND year(StartDate) <> year(EndDate)) b
JOIN {{_paid_lines}} p USING (PayBatchID)
GROUP BY 1, 2, 3
