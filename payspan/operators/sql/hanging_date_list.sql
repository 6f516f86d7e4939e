-- The year's hanging days as one ascending list.
SELECT {year} AS Year, string_agg(strftime(WorkDate, '%Y-%m-%d'), ',' ORDER BY WorkDate) AS Dates, count(*) AS Count
FROM (SELECT DISTINCT WorkDate FROM {{batches_with_hanging_dates}})
