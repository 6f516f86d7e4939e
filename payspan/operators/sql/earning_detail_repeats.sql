-- Earning lines delivered more than once and the money the repeats would double count.
SELECT EarningDetailID, count(*) AS Copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM earning_detail d WHERE d.EarningDetailID = p.EarningDetailID)) AS "Distinct",
       CAST(sum(TransactionAmount) - max(TransactionAmount) AS DECIMAL(28,2)) AS ExtraAmount
FROM earning_detail p
GROUP BY EarningDetailID HAVING count(*) > 1
