-- Groups whose label equals a requested label ignoring case and trailing spaces.
WITH r(Requested) AS (VALUES {departments_rows}),
g AS (SELECT OrgGroupID, coalesce(OrgGroupCode, '') || ' - ' || coalesce(OrgGroupCodeDesc, '') AS Label, IsActive FROM org_group)
SELECT r.Requested, g.OrgGroupID, g.Label, g.IsActive
FROM r LEFT JOIN g ON lower(rtrim(g.Label)) = lower(rtrim(r.Requested))
