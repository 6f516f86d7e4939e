-- Each posted wage line under the first reason that keeps it out of the report; the rest split by department.
WITH lines AS (
    SELECT y.ReportYear, j.*, b.BatchNumber, b.StartDate, b.EndDate
    FROM (SELECT unnest([2022, 2023, 2024]) AS ReportYear) y
    JOIN (SELECT DISTINCT * FROM pay_batch) b
      ON b.StartDate < make_timestamp(y.ReportYear + 1, 1, 1, 0, 0, 0) AND b.EndDate >= make_timestamp(y.ReportYear, 1, 1, 0, 0, 0)
    JOIN payroll_journal j ON j.PayBatchID = b.PayBatchID AND j.PayrollTypeID = 1
),
judged AS (
    SELECT ReportYear, PayrollJournalID, TransactionAmount,
           CASE WHEN GLAccountID NOT IN (SELECT GLAccountID FROM gl_account WHERE GLAccountID IS NOT NULL)
                  OR EmployeeID NOT IN (SELECT EmployeeId FROM employee_info WHERE EmployeeId IS NOT NULL) THEN 'no_master_row'
                WHEN OrgSetID NOT IN (102, 157, 158, 164, 176, 177, 494) THEN 'outside_org_sets'
                WHEN BatchNumber <= 19999999 THEN 'irregular_batch'
                WHEN NOT (StartDate >= make_timestamp(ReportYear, 1, 1, 0, 0, 0)
                          AND EndDate < make_timestamp(ReportYear + 1, 1, 1, 0, 0, 0)) THEN 'hanging_batch' END AS Category
    FROM lines
),
parts AS (
    SELECT w.ReportYear, w.TransactionAmount,
           CASE WHEN Department IS NULL THEN 'no_department'
                WHEN lower(rtrim(Department)) IN (SELECT lower(rtrim(x)) FROM (VALUES {departments_rows}) v(x)) THEN 'reported'
                ELSE 'other_department' END AS Category, w.PayrollJournalID
    FROM {per_year:_wage_parts} w
    JOIN judged l ON l.ReportYear = w.ReportYear AND l.PayrollJournalID = w.PayrollJournalID AND l.Category IS NULL
)
SELECT ReportYear, Category, CAST(sum(TransactionAmount) AS DECIMAL(28,2)) AS Amount, count(DISTINCT PayrollJournalID) AS Lines
FROM (SELECT ReportYear, Category, TransactionAmount, PayrollJournalID FROM judged WHERE Category IS NOT NULL
      UNION ALL SELECT ReportYear, Category, TransactionAmount, PayrollJournalID FROM parts)
GROUP BY ReportYear, Category
