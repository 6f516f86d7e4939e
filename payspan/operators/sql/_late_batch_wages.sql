-- Journal parts in the year's report that were posted after its last stored run.
SELECT w.PayrollJournalID, w.TransactionAmount
FROM {{_wage_parts}} w
JOIN (SELECT PayrollJournalID, PostedAt FROM payroll_journal) j ON j.PayrollJournalID = w.PayrollJournalID
WHERE lower(rtrim(w.Department)) IN (SELECT lower(rtrim(x)) FROM (VALUES {departments_rows}) v(x))
  AND w.PayBatchID IN (SELECT PayBatchID FROM {{batches_by_year}})
  AND j.PostedAt > (SELECT max(RunAt) FROM report_run WHERE ReportYear = {year})
