-- uses: reporting_lines
SELECT e.employee_id, count(*) FILTER (l.manager_id = e.employee_id) AS direct_reports,
    count(l.employee_id) AS total_reports,
    count(*) FILTER (below.termination_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-08') AS leavers_below
FROM employees e
LEFT JOIN reporting_lines l ON l.above = e.employee_id AND l.employee_id <> e.employee_id
LEFT JOIN employees below ON below.employee_id = l.employee_id
GROUP BY e.employee_id
