-- Every distinct batch expanded into its calendar days.
SELECT DISTINCT p.PayBatchID, p.BatchNumber, p.PayYear, c.UTDate AS WorkDate, c.IsWorkDay
FROM pay_batch p JOIN utility_calendar c ON c.UTDate BETWEEN p.StartDate AND p.EndDate
