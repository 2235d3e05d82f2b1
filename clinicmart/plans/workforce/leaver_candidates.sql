-- For each day from 2024-01-01 to 2025-10-01, the combinations of records that make an employee due.
WITH days AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-10-01', INTERVAL 1 DAY)) AS midnight)
SELECT midnight, s.employee_id, s.effective_start::DATE AS leaver_date, s.group_name,
    m.manager_id, a.job_name, a.site, a.location_name
FROM employee_records s
JOIN days ON s.effective_start BETWEEN midnight AND midnight + INTERVAL 7 DAY
JOIN employee_records m ON m.employee_id = s.employee_id AND m.record_type = 'manager'
    AND midnight BETWEEN m.effective_start AND coalesce(m.effective_end, 'infinity')
JOIN employee_records a ON a.employee_id = s.employee_id AND a.record_type = 'assignment' AND a.is_primary
    AND midnight BETWEEN a.effective_start AND coalesce(a.effective_end, 'infinity')
WHERE s.record_type = 'status' AND lower(rtrim(s.status_name)) = 'terminated' AND s.effective_end IS NULL
    AND coalesce(s.group_name, '') NOT ILIKE '%international%'
