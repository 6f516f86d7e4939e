-- Copies of each distinct report row in a run and in the year's run before it, where they differ.
WITH runs AS (
    SELECT ReportYear, RunID AS NewRunID, lag(RunID) OVER (PARTITION BY ReportYear ORDER BY RunAt, RunID) AS OldRunID
    FROM (SELECT DISTINCT * FROM report_run)
),
counted AS (
    SELECT RunID, Account, EmployeeNumber, EmployeeName, Wages, PayPeriod, count(*) AS Copies
    FROM report_run_row GROUP BY ALL
),
old AS (SELECT r.ReportYear, r.OldRunID, r.NewRunID, c.* EXCLUDE (RunID) FROM runs r JOIN counted c ON c.RunID = r.OldRunID),
new AS (SELECT r.ReportYear, r.OldRunID, r.NewRunID, c.* EXCLUDE (RunID) FROM runs r JOIN counted c ON c.RunID = r.NewRunID
        WHERE r.OldRunID IS NOT NULL)
SELECT coalesce(o.ReportYear, n.ReportYear) AS ReportYear, coalesce(o.OldRunID, n.OldRunID) AS OldRunID,
       coalesce(o.NewRunID, n.NewRunID) AS NewRunID, coalesce(o.Account, n.Account) AS Account,
       coalesce(o.EmployeeNumber, n.EmployeeNumber) AS EmployeeNumber,
       coalesce(o.EmployeeName, n.EmployeeName) AS EmployeeName, coalesce(o.Wages, n.Wages) AS Wages,
       coalesce(o.PayPeriod, n.PayPeriod) AS PayPeriod,
       coalesce(o.Copies, 0) AS OldCopies, coalesce(n.Copies, 0) AS NewCopies,
       CAST(coalesce(o.Wages, n.Wages) * (coalesce(n.Copies, 0) - coalesce(o.Copies, 0)) AS DECIMAL(28,2)) AS WagesChange
FROM old o FULL JOIN new n
  ON n.NewRunID = o.NewRunID AND n.Account IS NOT DISTINCT FROM o.Account
 AND n.EmployeeNumber IS NOT DISTINCT FROM o.EmployeeNumber AND n.EmployeeName IS NOT DISTINCT FROM o.EmployeeName
 AND n.Wages IS NOT DISTINCT FROM o.Wages AND n.PayPeriod IS NOT DISTINCT FROM o.PayPeriod
WHERE coalesce(o.Copies, 0) <> coalesce(n.Copies, 0)
