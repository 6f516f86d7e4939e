-- Per reported year: facts in the report that arrived after its last stored run.
WITH last AS (
    SELECT ReportYear, arg_max(RunID, (RunAt, RunID)) AS LastRunID, max(RunAt) AS LastRunAt FROM report_run GROUP BY ReportYear
),
batch AS (
    SELECT ReportYear, count(DISTINCT PayrollJournalID) AS n, sum(TransactionAmount) AS s
    FROM {per_year:_late_batch_wages:2021,2022,2023,2024} GROUP BY 1
),
daily AS (
    SELECT ReportYear, count(DISTINCT PayrollID) AS n, sum(TransactionAmount) AS s
    FROM {per_year:_late_daily_wages:2021,2022,2023,2024} GROUP BY 1
)
SELECT last.*, coalesce(batch.n, 0) AS LateJournalLines, CAST(coalesce(batch.s, 0) AS DECIMAL(28,2)) AS LateBatchWages,
       coalesce(daily.n, 0) AS LateEntries, CAST(coalesce(daily.s, 0) AS DECIMAL(28,2)) AS LateDailyWages,
       coalesce(batch.n, 0) + coalesce(daily.n, 0) > 0 AS RerunNeeded
FROM last LEFT JOIN batch ON batch.ReportYear = last.ReportYear LEFT JOIN daily ON daily.ReportYear = last.ReportYear
