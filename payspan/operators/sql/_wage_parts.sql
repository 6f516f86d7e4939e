-- Wage journal lines of batches overlapping the year, split across the departments the employee
-- earned in for that batch and account, in proportion to those non-voided earnings.  Shares are
-- computed in whole cents (half away from zero); the remainder goes to the largest share, ties to
-- the smallest department label.
WITH b AS (
    SELECT DISTINCT PayBatchID, BatchNumber, StartDate, EndDate FROM pay_batch
    WHERE StartDate < TIMESTAMP '{next_year}-01-01 00:00:00' AND EndDate >= TIMESTAMP '{year}-01-01 00:00:00'
),
j AS (
    SELECT pj.PayrollJournalID, pj.EmployeeID, pj.PayBatchID, pj.GLAccountID, pj.PayrollTypeID, pj.TransactionAmount,
           coalesce(gl.GLAccountDelimiter, '') || ' ' || coalesce(gl.GLAccountDescription, '') AS Account,
           ei.EmployeeNumber, ei.EmployeeName, ei.DepartmentId, b.BatchNumber, b.StartDate, b.EndDate
    FROM payroll_journal pj
    JOIN b ON b.PayBatchID = pj.PayBatchID
    JOIN gl_account gl ON gl.GLAccountID = pj.GLAccountID
    JOIN employee_info ei ON ei.EmployeeId = pj.EmployeeID
    WHERE pj.PayrollTypeID = 1 AND pj.OrgSetID IN (102, 157, 158, 164, 176, 177, 494)
),
w AS (
    SELECT ed.EmployeeID, ed.PayBatchID, ed.GLAccountID,
           coalesce(og.OrgGroupCode, '') || ' - ' || coalesce(og.OrgGroupCodeDesc, '') AS Department,
           sum(ed.TransactionAmount) AS Weight
    FROM (SELECT DISTINCT * FROM earning_detail) ed
    JOIN (SELECT DISTINCT * FROM payroll_hours) ph ON ph.PayrollHoursID = ed.PayrollID
    JOIN org_structure os ON os.OrgStructureID = ph.OrgStructureID
    JOIN org_group og ON og.OrgGroupID = os.Level1ID
    WHERE ph.VoidedFlag = false
    GROUP BY 1, 2, 3, 4
    HAVING sum(ed.TransactionAmount) > 0
),
t AS (SELECT EmployeeID, PayBatchID, GLAccountID, sum(Weight) AS Total FROM w GROUP BY 1, 2, 3),
pieces AS (
    SELECT j.PayrollJournalID, w.Department,
           CAST(round(j.TransactionAmount * 100) AS HUGEINT) AS a,
           CAST(round(w.Weight * 100) AS HUGEINT) AS wt,
           CAST(round(t.Total * 100) AS HUGEINT) AS tt,
           row_number() OVER (PARTITION BY j.PayrollJournalID ORDER BY w.Weight DESC, w.Department) AS rk
    FROM j
    JOIN w ON w.EmployeeID = j.EmployeeID AND w.PayBatchID = j.PayBatchID AND w.GLAccountID = j.GLAccountID
    JOIN t ON t.EmployeeID = j.EmployeeID AND t.PayBatchID = j.PayBatchID AND t.GLAccountID = j.GLAccountID
),
cents AS (
    SELECT PayrollJournalID, Department, rk, a,
           sign(a * wt) * ((2 * abs(a * wt) + tt) // (2 * tt)) AS c
    FROM pieces
),
fixed AS (
    SELECT PayrollJournalID, Department,
           c + CASE WHEN rk = 1 THEN a - sum(c) OVER (PARTITION BY PayrollJournalID) ELSE 0 END AS c
    FROM cents
),
split AS (
    SELECT j.PayrollJournalID, j.Account, j.EmployeeNumber, j.EmployeeName, CAST(f.c AS DECIMAL(38,0)) / 100 AS Amount,
           j.PayrollTypeID, j.BatchNumber, j.PayBatchID, j.GLAccountID, j.DepartmentId, f.Department,
           j.StartDate, j.EndDate
    FROM j JOIN fixed f ON f.PayrollJournalID = j.PayrollJournalID
    UNION ALL
    SELECT j.PayrollJournalID, j.Account, j.EmployeeNumber, j.EmployeeName, j.TransactionAmount, j.PayrollTypeID, j.BatchNumber,
           j.PayBatchID, j.GLAccountID, j.DepartmentId, NULL, j.StartDate, j.EndDate
    FROM j
    WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.EmployeeID = j.EmployeeID AND t.PayBatchID = j.PayBatchID
                                      AND t.GLAccountID = j.GLAccountID)
)
SELECT PayrollJournalID, Account, EmployeeNumber, EmployeeName, CAST(Amount AS DECIMAL(18,2)) AS TransactionAmount, PayrollTypeID,
       BatchNumber, PayBatchID, GLAccountID, DepartmentId, Department, StartDate, EndDate
FROM split
