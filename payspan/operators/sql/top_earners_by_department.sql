-- Employees ranked by wages per department and work year; ranks up to 10 (ties share a rank).
WITH a AS (
    SELECT u.Department, CAST(year(p.WorkDate) AS INTEGER) AS WorkYear, p.EmployeeID,
           CAST(sum(p.TransactionAmount) AS DECIMAL(28,2)) AS Amount
    FROM {{_paid_lines}} p JOIN {{_unit_departments}} u USING (OrgStructureID)
    GROUP BY 1, 2, 3
),
r AS (
    SELECT a.*, CAST(1 + (SELECT count(*) FROM a b WHERE b.Department = a.Department AND b.WorkYear = a.WorkYear
                          AND (a.Amount IS NULL AND b.Amount IS NOT NULL OR b.Amount > a.Amount)) AS INTEGER) AS Rank
    FROM a
)
SELECT Department, WorkYear, EmployeeID, Amount, Rank FROM r WHERE Rank <= 10
