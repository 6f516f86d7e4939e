-- Each distinct batch against each calendar year its period touches.
WITH b AS (SELECT DISTINCT PayBatchID, BatchNumber, StartDate, EndDate FROM pay_batch
           WHERE StartDate IS NOT NULL AND EndDate IS NOT NULL),
y AS (SELECT b.*, CAST(g.y AS INTEGER) AS Year FROM b, LATERAL generate_series(year(b.StartDate), year(b.EndDate)) g(y)
      WHERE b.StartDate <= b.EndDate)
SELECT PayBatchID, Year, BatchNumber,
       CASE WHEN BatchNumber <= 19999999 THEN 'irregular'
            WHEN StartDate >= make_timestamp(Year, 1, 1, 0, 0, 0) AND EndDate < make_timestamp(Year + 1, 1, 1, 0, 0, 0) THEN 'whole'
            ELSE 'hanging' END AS Class,
       CAST((SELECT count(*) FROM generate_series(CAST(StartDate AS DATE), CAST(EndDate AS DATE), INTERVAL 1 DAY) d(day)
             WHERE CAST(d.day AS TIMESTAMP) >= StartDate AND CAST(d.day AS TIMESTAMP) <= EndDate
               AND year(d.day) = Year) AS INTEGER) AS InYearDays
FROM y
UNION ALL
SELECT PayBatchID, CAST(year(StartDate) AS INTEGER), BatchNumber, 'reversed', 0 FROM b WHERE StartDate > EndDate
