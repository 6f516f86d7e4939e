-- Employees now outside HR department 104 who worked in the ranger groups during the year.
SELECT ei.EmployeeId, ei.EmployeeNumber, ei.DepartmentId AS CurrentDepartmentId,
       CAST(sum(ph.HoursWorked) AS DECIMAL(28,2)) AS WorkedHours
FROM (SELECT DISTINCT * FROM payroll_hours) ph
JOIN org_structure os ON os.OrgStructureID = ph.OrgStructureID
JOIN org_group og ON og.OrgGroupID = os.Level1ID
JOIN employee_info ei ON ei.EmployeeId = ph.EmployeeID
WHERE ph.VoidedFlag = false
  AND ph.WorkDate >= TIMESTAMP '{year}-01-01 00:00:00' AND ph.WorkDate < TIMESTAMP '{next_year}-01-01 00:00:00'
  AND og.OrgGroupCode IN ('2010', '2011', '2013')
  AND ei.DepartmentId <> 104
GROUP BY 1, 2, 3
