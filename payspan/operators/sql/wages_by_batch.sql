-- Wage journal lines of batches overlapping the year, split across departments.
SELECT * EXCLUDE (PayrollJournalID) FROM {{_wage_parts}}
