WITH months AS (
    SELECT last_day(unnest(generate_series(DATE '2023-12-01', DATE '2025-09-01', INTERVAL 1 MONTH))) AS month_end
),
employed AS (
    SELECT month_end, employee_id, lower(rtrim(group_name)) AS staff_group, weekly_hours
    FROM employee_records
    JOIN months ON month_end BETWEEN effective_start AND coalesce(effective_end, 'infinity')
    WHERE record_type = 'status'
    QUALIFY row_number() OVER (PARTITION BY month_end, employee_id ORDER BY effective_start DESC, record_id DESC) = 1
        AND lower(rtrim(status_name)) <> 'terminated'
),
earlier AS (SELECT * REPLACE (last_day(month_end + 1) AS month_end) FROM employed)
SELECT month_end, if(now.employee_id IS NULL, earlier.staff_group, now.staff_group) AS group_name,
    count(now.employee_id) AS headcount, sum(now.weekly_hours)::DECIMAL(28, 4) AS weekly_hours,
    count(*) - count(earlier.employee_id) AS joiners, count(*) - count(now.employee_id) AS leavers
FROM employed now
FULL JOIN earlier USING (month_end, employee_id)
WHERE month_end BETWEEN DATE '2024-01-31' AND DATE '2025-09-30'
GROUP BY 1, 2
