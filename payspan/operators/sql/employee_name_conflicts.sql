-- Employees with two or more distinct name labels.
WITH n AS (SELECT EmployeeId, coalesce(LastName, '') || ', ' || coalesce(FirstName, '') || ' ' || coalesce(MiddleName, '') AS Label
           FROM employee_name)
SELECT EmployeeId, count(*) AS Records, count(DISTINCT Label) AS Labels, max(Label) AS Chosen,
       count(DISTINCT lower(trim(Label))) = 1 AS CaseOnly
FROM n GROUP BY EmployeeId HAVING count(DISTINCT Label) >= 2
