-- Runs of seven or more consecutive worked days per employee.
WITH d AS (
    SELECT DISTINCT EmployeeID, CAST(WorkDate AS DATE) AS Day FROM payroll_hours
    WHERE VoidedFlag = false AND HoursWorked > 0 AND WorkDate IS NOT NULL
),
g AS (SELECT EmployeeID, Day, Day - CAST(row_number() OVER (PARTITION BY EmployeeID ORDER BY Day) AS INTEGER) AS island FROM d)
SELECT EmployeeID, CAST(min(Day) AS TIMESTAMP) AS StartDay, CAST(max(Day) AS TIMESTAMP) AS EndDay,
       CAST(count(*) AS INTEGER) AS Days
FROM g GROUP BY EmployeeID, island HAVING count(*) >= 7
