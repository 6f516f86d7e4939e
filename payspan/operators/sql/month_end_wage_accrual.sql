-- Every paid line against every month end: owed if worked by then and not yet checked.
WITH lines AS (
    SELECT p.EarningDetailID, p.EmployeeID, p.GLAccountID, p.TransactionAmount, u.Department,
           CAST(p.WorkDate AS DATE) AS WorkDay, CAST(b.CheckDate AS DATE) AS CheckDay
    FROM {{_paid_lines}} p
    JOIN {{_unit_departments}} u ON u.OrgStructureID = p.OrgStructureID
    JOIN (SELECT DISTINCT * FROM pay_batch) b ON b.PayBatchID = p.PayBatchID
),
months AS (
    SELECT DISTINCT last_day(CAST(d.day AS DATE)) AS MonthEnd
    FROM (SELECT unnest(generate_series(min(WorkDay), max(WorkDay), INTERVAL 1 DAY)) AS day FROM lines) d
)
SELECT CAST(m.MonthEnd AS TIMESTAMP) AS MonthEnd, l.Department, l.GLAccountID,
       CAST(sum(l.TransactionAmount) AS DECIMAL(28,2)) AS Accrued, count(*) AS Lines,
       count(DISTINCT l.EmployeeID) AS Employees
FROM months m JOIN lines l ON l.WorkDay <= m.MonthEnd AND (l.CheckDay > m.MonthEnd OR l.CheckDay IS NULL)
GROUP BY 1, 2, 3
