-- uses: list_entries, employee_full_refresh, leaver_candidates
WITH control AS (FROM list_entries WHERE list_name = 'load_control' AND folded = 'employees'),
fresh AS (
    FROM employee_full_refresh WHERE EXISTS (FROM control)
    UNION ALL
    FROM employees WHERE NOT EXISTS (FROM control)
)
SELECT DISTINCT employee_id, first_name, last_name, leaver_date
FROM leaver_candidates
JOIN fresh USING (employee_id)
WHERE midnight = TIMESTAMP '2025-10-01'
