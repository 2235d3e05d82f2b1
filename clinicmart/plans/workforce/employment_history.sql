-- uses: records_by_day
WITH states AS (
    SELECT s.employee_id, s.day, s.status_name, s.group_name, s.weekly_hours, m.manager_id, a.job_name, a.site, a.fte
    FROM records_by_day s
    LEFT JOIN records_by_day m ON m.employee_id = s.employee_id AND m.day = s.day AND m.record_type = 'manager'
    LEFT JOIN records_by_day a ON a.employee_id = s.employee_id AND a.day = s.day AND a.record_type = 'assignment'
    WHERE s.record_type = 'status'
),
runs AS (
    SELECT *, day - (row_number() OVER (
        PARTITION BY employee_id, status_name, group_name, weekly_hours, manager_id, job_name, site, fte ORDER BY day
    ))::INT AS run
    FROM states
)
SELECT employee_id, min(day) AS valid_from, nullif(max(day), DATE '2025-10-01') AS valid_to,
    status_name, group_name, weekly_hours, manager_id, job_name, site, fte
FROM runs
GROUP BY employee_id, run, status_name, group_name, weekly_hours, manager_id, job_name, site, fte
