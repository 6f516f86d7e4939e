-- Voided and unknown-status time entries per org unit and work year.
SELECT OrgStructureID, CAST(year(WorkDate) AS INTEGER) AS WorkYear, count(*) AS TotalEntries,
       count(CASE WHEN VoidedFlag THEN 1 END) AS VoidedEntries,
       CAST(coalesce(sum(CASE WHEN VoidedFlag THEN HoursWorked END), 0) AS DECIMAL(28,2)) AS VoidedHours,
       count(CASE WHEN VoidedFlag IS NULL THEN 1 END) AS UnknownEntries
FROM (SELECT DISTINCT * FROM payroll_hours)
WHERE WorkDate IS NOT NULL
GROUP BY 1, 2
