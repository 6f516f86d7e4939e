-- Regular earning lines whose hourly rate is over three times, or under a third of, the employee's median.
WITH l AS (
    SELECT ed.EarningDetailID, ed.EmployeeID,
           CAST(ed.TransactionAmount AS DOUBLE) / CAST(ph.HoursWorked AS DOUBLE) AS Rate
    FROM (SELECT DISTINCT * FROM earning_detail) ed
    JOIN (SELECT DISTINCT * FROM payroll_hours) ph ON ph.PayrollHoursID = ed.PayrollID
    WHERE ed.EarningCode = 'REG' AND ed.TransactionAmount IS NOT NULL AND ph.VoidedFlag = false AND ph.HoursWorked > 0
),
m AS (SELECT EmployeeID, median(Rate) AS MedianRate FROM l GROUP BY 1)
SELECT l.EarningDetailID, l.EmployeeID, l.Rate, m.MedianRate
FROM l JOIN m USING (EmployeeID)
WHERE l.Rate > 3 * m.MedianRate OR l.Rate < m.MedianRate / 3
