-- Posted wage totals per pay year at account, org2, org1 and year level.
WITH l AS (
    SELECT b.PayYear, gl.Org1Code, gl.Org2Code, a.AccountCode, pj.TransactionAmount
    FROM payroll_journal pj
    JOIN (SELECT DISTINCT PayBatchID, PayYear FROM pay_batch) b USING (PayBatchID)
    JOIN gl_account gl ON gl.GLAccountID = pj.GLAccountID
    JOIN account_chart a ON a.AccountID = gl.AccountID
    WHERE pj.PayrollTypeID = 1
)
SELECT PayYear, 'account' AS Level, Org1Code, Org2Code, AccountCode, CAST(sum(TransactionAmount) AS DECIMAL(28,2)) AS Amount, count(*) AS Lines FROM l GROUP BY 1, 3, 4, 5
UNION ALL
SELECT PayYear, 'org2', Org1Code, Org2Code, NULL, CAST(sum(TransactionAmount) AS DECIMAL(28,2)), count(*) FROM l GROUP BY 1, 3, 4
UNION ALL
SELECT PayYear, 'org1', Org1Code, NULL, NULL, CAST(sum(TransactionAmount) AS DECIMAL(28,2)), count(*) FROM l GROUP BY 1, 3
UNION ALL
SELECT PayYear, 'year', NULL, NULL, NULL, CAST(sum(TransactionAmount) AS DECIMAL(28,2)), count(*) FROM l GROUP BY 1
