-- uses: staged_employees, staged_pay
WITH routed(destination, batch_date, route, employee_id) AS (
    SELECT 'employees', batch_date, if(readable, 'accepted', 'unreadable'), employee_id FROM staged_employees
    UNION ALL
    SELECT 'pay_summary', batch_date, if(readable, 'accepted', 'unreadable'), employee_id FROM staged_pay
    UNION ALL
    SELECT destination, batch_date, 'unknown_destination', employee_id
    FROM hr_staging WHERE destination NOT IN ('employees', 'pay_summary')
)
SELECT destination, batch_date, route, count(*) AS row_count, count(DISTINCT employee_id) AS employees_seen
FROM routed
GROUP BY ALL
