WITH weeks AS (
    SELECT employee_id, date_trunc('week', pay_date)::DATE AS week_start,
        coalesce(sum(net_hours), 0)::DECIMAL(28, 4) AS paid_hours, count(DISTINCT pay_date::DATE) AS paid_days
    FROM (SELECT DISTINCT * FROM pay_summary)
    WHERE employee_id IS NOT NULL AND pay_date IS NOT NULL AND rate > 0 AND is_duplicate_time IS NOT TRUE
    GROUP BY ALL
)
SELECT w.*, weekly_hours AS contracted_hours, (paid_hours - weekly_hours)::DECIMAL(28, 4) AS excess_hours
FROM weeks w
LEFT JOIN employee_records s ON s.employee_id = w.employee_id AND record_type = 'status'
    AND week_start BETWEEN effective_start AND coalesce(effective_end, 'infinity')
QUALIFY row_number() OVER (PARTITION BY w.employee_id, week_start ORDER BY effective_start DESC, record_id DESC) = 1
