-- Copies the legacy employee-only join makes of each wage journal line, and their departments.
WITH f AS (
    SELECT ed.EmployeeID, coalesce(og.OrgGroupCode, '') || ' - ' || coalesce(og.OrgGroupCodeDesc, '') AS Department
    FROM earning_detail ed
    JOIN payroll_hours ph ON ph.PayrollHoursID = ed.PayrollID
    JOIN org_structure os ON os.OrgStructureID = ph.OrgStructureID
    JOIN org_group og ON og.OrgGroupID = os.Level1ID
),
e AS (SELECT EmployeeID, count(*) AS Copies, count(DISTINCT Department) AS Departments FROM f GROUP BY 1)
SELECT pj.PayrollJournalID, pj.EmployeeID, coalesce(e.Copies, 0) AS Copies, coalesce(e.Departments, 0) AS Departments
FROM payroll_journal pj LEFT JOIN e ON e.EmployeeID = pj.EmployeeID
WHERE pj.PayrollTypeID = 1
