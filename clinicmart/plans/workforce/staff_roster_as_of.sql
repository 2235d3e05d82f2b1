-- uses: current_records
SELECT e.employee_id, s.record_id AS status_record_id, m.record_id AS manager_record_id,
    a.record_id AS assignment_record_id, e.display_name, s.status_name, s.group_name,
    try_cast(s.weekly_hours AS DECIMAL(10, 2)) AS weekly_hours, boss.display_name AS manager_name,
    a.job_name, a.location_name, a.site, try_cast(a.fte AS DECIMAL(10, 2)) AS fte
FROM employees e
JOIN current_records s ON s.employee_id = e.employee_id AND s.record_type = 'status'
JOIN current_records m ON m.employee_id = e.employee_id AND m.record_type = 'manager'
JOIN current_records a ON a.employee_id = e.employee_id AND a.record_type = 'assignment' AND a.is_primary
LEFT JOIN employees boss ON boss.employee_id = m.manager_id
