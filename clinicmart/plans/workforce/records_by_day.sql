-- The status, manager and main assignment record that holds on each day up to 2025-10-01.
WITH spread AS (
    SELECT *, unnest(generate_series(effective_start::DATE, DATE '2025-10-01', INTERVAL 1 DAY)) AS midnight
    FROM employee_records
    WHERE record_type IN ('status', 'manager') OR record_type = 'assignment' AND is_primary
)
SELECT employee_id, record_type, midnight::DATE AS day, lower(rtrim(status_name)) AS status_name,
    lower(rtrim(group_name)) AS group_name, weekly_hours, manager_id, lower(rtrim(job_name)) AS job_name,
    lower(rtrim(site)) AS site, fte
FROM spread
WHERE midnight BETWEEN effective_start AND coalesce(effective_end, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY employee_id, record_type, midnight ORDER BY effective_start DESC, record_id DESC
) = 1
