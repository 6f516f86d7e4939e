-- Daily wages: the year's labelled lines summed per label group and work day.
WITH lines AS (
    SELECT Department, EmployeeNumber, EmployeeName, PayBatchID, SeparateCheckID,
           CAST(CAST(WorkDate AS DATE) AS TIMESTAMP) AS WorkDate, GLAccount, HoursWorked, TransactionAmount
    FROM {{employee_hours_detail}}
)
SELECT Department, EmployeeNumber, EmployeeName, PayBatchID, SeparateCheckID,
       WorkDate AS CheckStart, WorkDate AS CheckEnd, WorkDate, GLAccount,
       CAST(sum(HoursWorked) AS DECIMAL(18,2)) AS SumHoursWorked,
       CAST(sum(TransactionAmount) AS DECIMAL(18,2)) AS SumTransactionAmount
FROM lines
GROUP BY Department, EmployeeNumber, EmployeeName, PayBatchID, SeparateCheckID, GLAccount, WorkDate
