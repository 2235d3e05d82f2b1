WITH sides AS (
    SELECT batch_date, time_entry_id,
        sum(net_hours)::DECIMAL(28, 4) AS hours, sum(pay_amount)::DECIMAL(28, 4) AS amount
    FROM (SELECT DISTINCT * FROM hr_staging)
    WHERE destination = 'pay_summary' AND time_entry_id IS NOT NULL
    GROUP BY ALL
)
SELECT time_entry_id,
    CASE WHEN o.batch_date IS NULL THEN 'added' WHEN n.batch_date IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    o.hours AS old_hours, n.hours AS new_hours, o.amount AS old_amount, n.amount AS new_amount
FROM (FROM sides WHERE batch_date = DATE '2025-09-30') o
FULL JOIN (FROM sides WHERE batch_date = DATE '2025-10-01') n USING (time_entry_id)
WHERE change_type <> 'changed' OR o.hours IS DISTINCT FROM n.hours OR o.amount IS DISTINCT FROM n.amount
