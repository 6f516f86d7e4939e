-- The legacy printed pay period of every batch.
SELECT DISTINCT PayBatchID, {pay_period:StartDate} || ' - ' || {pay_period:EndDate} AS PayPeriod FROM pay_batch
