-- The year's whole batch ids as one ascending list.
SELECT {year} AS Year, string_agg(CAST(PayBatchID AS VARCHAR), ',' ORDER BY PayBatchID) AS Batches, count(*) AS Count
FROM {{batches_by_year}}
