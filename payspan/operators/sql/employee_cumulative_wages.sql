-- Year-to-date earnings per employee after each checked batch of the pay year.
WITH b AS (SELECT DISTINCT PayBatchID, PayYear, CheckDate FROM pay_batch WHERE CheckDate IS NOT NULL),
a AS (
    SELECT ed.EmployeeID, ed.PayBatchID, b.PayYear, b.CheckDate, CAST(sum(ed.TransactionAmount) AS DECIMAL(28,2)) AS BatchAmount
    FROM (SELECT DISTINCT * FROM earning_detail) ed JOIN b USING (PayBatchID)
    GROUP BY 1, 2, 3, 4
)
SELECT x.EmployeeID, x.PayBatchID, x.PayYear, x.CheckDate, x.BatchAmount,
       (SELECT CAST(sum(y.BatchAmount) AS DECIMAL(28,2)) FROM a y
        WHERE y.EmployeeID = x.EmployeeID AND y.PayYear = x.PayYear
          AND (y.CheckDate < x.CheckDate OR (y.CheckDate = x.CheckDate AND y.PayBatchID <= x.PayBatchID))) AS YearToDate
FROM a x
