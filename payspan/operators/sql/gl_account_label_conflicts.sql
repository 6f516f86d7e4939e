-- GL accounts whose two report labels differ.
WITH l AS (
    SELECT gl.GLAccountID,
           coalesce(gl.Org1Code, '') || '.' || coalesce(gl.Org2Code, '') || '.' || coalesce(a.AccountCode, '') || ' - '
               || coalesce(a.AccountDescription, '') AS DailyLabel,
           coalesce(gl.GLAccountDelimiter, '') || ' ' || coalesce(gl.GLAccountDescription, '') AS BatchLabel
    FROM gl_account gl LEFT JOIN account_chart a ON a.AccountID = gl.AccountID
)
SELECT * FROM l WHERE DailyLabel <> BatchLabel
