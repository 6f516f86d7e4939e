-- Regular batches whose whole period lies inside [Y-01-01, Y+1-01-01).
SELECT DISTINCT PayBatchID, BatchNumber, StartDate, EndDate
FROM pay_batch
WHERE BatchNumber > 19999999
  AND StartDate >= TIMESTAMP '{year}-01-01 00:00:00'
  AND EndDate < TIMESTAMP '{next_year}-01-01 00:00:00'
