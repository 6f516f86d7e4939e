-- First and last non-voided work date per employee and department group.
SELECT ph.EmployeeID, u.OrgGroupID, min(ph.WorkDate) AS FirstWorkDate, max(ph.WorkDate) AS LastWorkDate,
       count(*) AS Entries, CAST(sum(ph.HoursWorked) AS DECIMAL(28,2)) AS Hours
FROM (SELECT DISTINCT * FROM payroll_hours) ph JOIN {{_unit_departments}} u USING (OrgStructureID)
WHERE ph.VoidedFlag = false AND ph.WorkDate IS NOT NULL
GROUP BY 1, 2
