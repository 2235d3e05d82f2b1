-- uses: current_records
SELECT DISTINCT e.employee_id, a.detail AS address, c.detail AS personal_email, i.detail AS identification
FROM employees e
LEFT JOIN current_records a ON a.employee_id = e.employee_id AND a.record_type = 'address'
LEFT JOIN current_records c ON c.employee_id = e.employee_id AND c.record_type = 'contact'
    AND NOT c.is_system AND c.detail NOT ILIKE '%@work.example%'
LEFT JOIN current_records i ON i.employee_id = e.employee_id AND i.record_type = 'identification'
    AND i.detail NOT ILIKE '%legacy%'
