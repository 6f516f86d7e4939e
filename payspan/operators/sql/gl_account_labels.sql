-- Daily-branch and batch-branch labels of every GL account.
SELECT gl.GLAccountID,
       CASE WHEN a.AccountID IS NOT NULL THEN coalesce(gl.Org1Code, '') || '.' || coalesce(gl.Org2Code, '') || '.'
            || coalesce(a.AccountCode, '') || ' - ' || coalesce(a.AccountDescription, '') END AS GLAccount,
       coalesce(gl.GLAccountDelimiter, '') || ' ' || coalesce(gl.GLAccountDescription, '') AS Account
FROM gl_account gl LEFT JOIN account_chart a ON a.AccountID = gl.AccountID
