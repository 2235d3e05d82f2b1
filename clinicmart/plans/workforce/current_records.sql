-- The distinct HR records in force on the as-of date.
SELECT DISTINCT * FROM employee_records
WHERE TIMESTAMP '2025-10-01' BETWEEN effective_start AND coalesce(effective_end, 'infinity')
