SELECT employee_id, display_name, login_name AS e_mail
FROM employees
WHERE employee_id IN (
    SELECT employee_id FROM employee_records
    WHERE record_type = 'status' AND lower(rtrim(status_name)) = 'terminated' AND effective_end IS NULL
        AND effective_start BETWEEN TIMESTAMP '2025-10-01' AND TIMESTAMP '2025-10-08'
        AND coalesce(group_name, '') NOT ILIKE '%international%'
)
