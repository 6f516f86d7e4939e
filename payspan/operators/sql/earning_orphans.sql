-- Earning lines the report's inner joins drop, one row per reason.
WITH ed AS (SELECT DISTINCT * FROM earning_detail),
x AS (
    SELECT ed.*, ph.PayrollHoursID AS entry, ph.OrgStructureID,
           EXISTS (SELECT 1 FROM org_structure os JOIN org_group og ON og.OrgGroupID = os.Level1ID
                   WHERE os.OrgStructureID = ph.OrgStructureID) AS has_department
    FROM ed LEFT JOIN (SELECT DISTINCT PayrollHoursID, OrgStructureID FROM payroll_hours) ph ON ph.PayrollHoursID = ed.PayrollID
)
SELECT EarningDetailID, 'no_hours' AS Reason, EmployeeID, PayBatchID, TransactionAmount AS Amount FROM x WHERE entry IS NULL
UNION ALL
SELECT EarningDetailID, 'no_employee', EmployeeID, PayBatchID, TransactionAmount FROM x
WHERE NOT EXISTS (SELECT 1 FROM employee e WHERE e.EmployeeId = x.EmployeeID)
UNION ALL
SELECT EarningDetailID, 'no_gl_account', EmployeeID, PayBatchID, TransactionAmount FROM x
WHERE NOT EXISTS (SELECT 1 FROM gl_account g WHERE g.GLAccountID = x.GLAccountID)
UNION ALL
SELECT EarningDetailID, 'no_batch', EmployeeID, PayBatchID, TransactionAmount FROM x
WHERE NOT EXISTS (SELECT 1 FROM pay_batch b WHERE b.PayBatchID = x.PayBatchID)
UNION ALL
SELECT EarningDetailID, 'no_department', EmployeeID, PayBatchID, TransactionAmount FROM x
WHERE entry IS NOT NULL AND NOT has_department
