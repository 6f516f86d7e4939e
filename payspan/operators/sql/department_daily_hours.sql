-- Non-voided hours, entries and employees per org unit and day.
SELECT OrgStructureID, CAST(CAST(WorkDate AS DATE) AS TIMESTAMP) AS WorkDay,
       CAST(sum(HoursWorked) AS DECIMAL(28,2)) AS Hours, count(*) AS Entries, count(DISTINCT EmployeeID) AS Employees
FROM (SELECT DISTINCT * FROM payroll_hours)
WHERE VoidedFlag = false AND WorkDate IS NOT NULL
GROUP BY 1, 2
