-- One display name per employee: the greatest name label, with its record count.
SELECT e.EmployeeId, e.EmployeeNumber,
       max(coalesce(n.LastName, '') || ', ' || coalesce(n.FirstName, '') || ' ' || coalesce(n.MiddleName, '')) AS EmployeeName,
       count(*) AS NameRecords
FROM employee e JOIN employee_name n ON n.EmployeeId = e.EmployeeId
GROUP BY 1, 2
