-- Time entries delivered more than once and the hours the repeats would add.
SELECT PayrollHoursID, count(*) AS Copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM payroll_hours d WHERE d.PayrollHoursID = p.PayrollHoursID)) AS "Distinct",
       CAST(sum(HoursWorked) - max(HoursWorked) AS DECIMAL(28,2)) AS ExtraHours
FROM payroll_hours p
GROUP BY PayrollHoursID HAVING count(*) > 1
