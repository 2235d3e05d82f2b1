-- uses: reporting_lines
SELECT l.employee_id, l.manager_id, max(top.employee_id) AS top_id,
    if(top_id IS NULL, NULL, count(l.above))::INT AS depth, top_id IS NULL AS loops
FROM reporting_lines l
LEFT JOIN reporting_lines top ON top.employee_id = coalesce(l.above, l.employee_id) AND top.manager_id IS NULL
GROUP BY l.employee_id, l.manager_id
