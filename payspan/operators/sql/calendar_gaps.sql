-- Days missing from the calendar inside the batches' span, with how many batch periods contain them.
WITH span AS (SELECT min(CAST(StartDate AS DATE)) AS lo, max(CAST(EndDate AS DATE)) AS hi FROM pay_batch WHERE StartDate <= EndDate),
d AS (SELECT CAST(g.d AS TIMESTAMP) AS MissingDate FROM span, LATERAL generate_series(span.lo, span.hi, INTERVAL 1 DAY) g(d))
SELECT d.MissingDate,
       (SELECT count(DISTINCT PayBatchID) FROM pay_batch p WHERE d.MissingDate BETWEEN p.StartDate AND p.EndDate) AS Batches
FROM d WHERE NOT EXISTS (SELECT 1 FROM utility_calendar c WHERE c.UTDate = d.MissingDate)
