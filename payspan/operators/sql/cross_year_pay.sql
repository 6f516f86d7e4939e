-- Earnings worked in one year and paid in a batch of another pay year.
SELECT u.Department, CAST(year(p.WorkDate) AS INTEGER) AS WorkYear, b.PayYear,
       CAST(sum(p.TransactionAmount) AS DECIMAL(28,2)) AS Amount, count(*) AS Lines
FROM {{_paid_lines}} p
JOIN {{_unit_departments}} u USING (OrgStructureID)
JOIN (SELECT DISTINCT PayBatchID, PayYear FROM pay_batch) b USING (PayBatchID)
WHERE year(p.WorkDate) <> b.PayYear
GROUP BY 1, 2, 3
