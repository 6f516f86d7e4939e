-- In-year calendar days of distinct regular batches that overlap the year without lying inside it.
WITH b AS (
    SELECT DISTINCT PayBatchID, BatchNumber, PayYear, StartDate, EndDate
    FROM pay_batch
    WHERE BatchNumber > 19999999
      AND StartDate < TIMESTAMP '{next_year}-01-01 00:00:00'
      AND EndDate >= TIMESTAMP '{year}-01-01 00:00:00'
      AND NOT (StartDate >= TIMESTAMP '{year}-01-01 00:00:00' AND EndDate < TIMESTAMP '{next_year}-01-01 00:00:00')
)
SELECT b.PayBatchID, b.BatchNumber, b.PayYear, b.StartDate, b.EndDate, c.UTDate AS WorkDate
FROM b JOIN utility_calendar c ON c.UTDate BETWEEN b.StartDate AND b.EndDate
WHERE c.UTDate >= TIMESTAMP '{year}-01-01 00:00:00' AND c.UTDate < TIMESTAMP '{next_year}-01-01 00:00:00'
