-- The yearly report: daily rows of hanging days and allocated journal rows of whole batches.
SELECT Account, EmployeeNumber, EmployeeName, Wages, PayPeriod FROM {{_report_branches}}
