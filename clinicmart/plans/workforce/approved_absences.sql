-- Approved absence records, copies included.
SELECT record_id, employee_id, pay_code_name, effective_start, effective_end
FROM employee_records
WHERE record_type = 'absence' AND lower(rtrim(status_name)) = 'approved'
