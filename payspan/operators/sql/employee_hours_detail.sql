-- Distinct non-voided earning lines worked in the year, with the daily report's labels.
WITH ed AS (SELECT DISTINCT * FROM earning_detail),
ph AS (SELECT DISTINCT * FROM payroll_hours),
names AS (
    SELECT EmployeeId,
           max(coalesce(LastName, '') || ', ' || coalesce(FirstName, '') || ' ' || coalesce(MiddleName, '')) AS EmployeeName
    FROM employee_name GROUP BY EmployeeId
)
SELECT ed.EarningDetailID,
       coalesce(og.OrgGroupCode, '') || ' - ' || coalesce(og.OrgGroupCodeDesc, '') AS Department,
       e.EmployeeNumber, n.EmployeeName, ed.PayBatchID, ed.SeparateCheckID, ph.WorkDate, ph.HoursWorked,
       coalesce(gl.Org1Code, '') || '.' || coalesce(gl.Org2Code, '') || '.' || coalesce(a.AccountCode, '')
           || ' - ' || coalesce(a.AccountDescription, '') AS GLAccount,
       ed.GLAccountID, ed.TransactionAmount
FROM ed
JOIN ph ON ph.PayrollHoursID = ed.PayrollID
JOIN org_structure os ON os.OrgStructureID = ph.OrgStructureID
JOIN org_group og ON og.OrgGroupID = os.Level1ID
JOIN employee e ON e.EmployeeId = ed.EmployeeID
JOIN gl_account gl ON gl.GLAccountID = ed.GLAccountID
JOIN account_chart a ON a.AccountID = gl.AccountID
JOIN names n ON n.EmployeeId = e.EmployeeId
WHERE ph.VoidedFlag = false
  AND ph.WorkDate >= TIMESTAMP '{year}-01-01 00:00:00'
  AND ph.WorkDate < TIMESTAMP '{next_year}-01-01 00:00:00'
