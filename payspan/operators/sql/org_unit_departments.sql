-- Every org unit with its level-1 group id and label.
SELECT os.OrgStructureID, os.OrgSetID, os.Level1ID AS OrgGroupID,
       CASE WHEN og.OrgGroupID IS NOT NULL THEN coalesce(og.OrgGroupCode, '') || ' - ' || coalesce(og.OrgGroupCodeDesc, '') END AS Department
FROM org_structure os LEFT JOIN org_group og ON og.OrgGroupID = os.Level1ID
