-- PayBatchID values that are null or repeated, with how many distinct rows they have.
WITH r AS (SELECT PayBatchID, count(*) AS n FROM pay_batch GROUP BY ALL),
d AS (SELECT PayBatchID, count(*) AS DistinctRows FROM (SELECT DISTINCT * FROM pay_batch) GROUP BY PayBatchID)
SELECT r.PayBatchID, r.n AS Occurrences, d.DistinctRows
FROM r JOIN d ON d.PayBatchID IS NOT DISTINCT FROM r.PayBatchID
WHERE r.PayBatchID IS NULL OR r.n > 1
