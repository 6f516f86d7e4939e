-- Building block: org unit to level-1 group and its label (units without a group are absent).
SELECT os.OrgStructureID, og.OrgGroupID,
       coalesce(og.OrgGroupCode, '') || ' - ' || coalesce(og.OrgGroupCodeDesc, '') AS Department
FROM org_structure os JOIN org_group og ON og.OrgGroupID = os.Level1ID
