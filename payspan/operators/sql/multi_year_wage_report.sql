-- The yearly report of every report year, tagged by year.
SELECT ReportYear, Account, EmployeeNumber, EmployeeName, Wages, PayPeriod FROM {per_year:_report_branches}
