-- Rows, wages and distinct employees per report year, branch and department.
SELECT ReportYear, Branch, Department, count(*) AS RowCount, CAST(sum(Wages) AS DECIMAL(28,2)) AS Wages,
       count(DISTINCT EmployeeNumber) AS Employees
FROM {per_year:_report_branches}
GROUP BY ReportYear, Branch, Department
