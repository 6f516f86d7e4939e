-- Legacy whole batches: strict start bound, every batch row.
SELECT PayBatchID, BatchNumber, StartDate, EndDate
FROM pay_batch
WHERE StartDate > TIMESTAMP '{year}-01-01 00:00:00'
  AND EndDate < TIMESTAMP '{next_year}-01-01 00:00:00'
  AND BatchNumber > 19999999
