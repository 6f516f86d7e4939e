-- Days from check date to posting of each batch's wage journal lines, per batch and org set.
WITH l AS (
    SELECT pj.*, pj.PostedAt > b.CheckDate + INTERVAL 14 DAY AS late, floor((epoch(pj.PostedAt) - epoch(b.CheckDate)) / 86400) AS lag
    FROM payroll_journal pj
    JOIN (SELECT DISTINCT PayBatchID, CheckDate FROM pay_batch WHERE CheckDate IS NOT NULL) b USING (PayBatchID)
    WHERE pj.PayrollTypeID = 1
)
SELECT PayBatchID, OrgSetID, count(*) AS Lines, CAST(sum(TransactionAmount) AS DECIMAL(28,2)) AS Amount,
       CAST(max(lag) AS INTEGER) AS MaxLagDays, count(CASE WHEN late THEN 1 END) AS LateLines,
       CAST(coalesce(sum(CASE WHEN late THEN TransactionAmount END), 0) AS DECIMAL(28,2)) AS LateAmount
FROM l GROUP BY 1, 2
