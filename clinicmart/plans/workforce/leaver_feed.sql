-- uses: leaver_candidates
SELECT DISTINCT e.employee_id, e.first_name, e.last_name, e.display_name, job_name AS description, site AS office,
    e.login_name AS e_mail, job_name AS job_title, location_name AS department,
    regexp_replace(group_name, ' colleague', '', 'gi') AS company, boss.display_name AS manager, leaver_date,
    'Leaving Permanently' AS leaving_type, midnight AS created_at
FROM leaver_candidates c
JOIN employees e ON e.employee_id = c.employee_id
LEFT JOIN employees boss ON boss.employee_id = c.manager_id
WHERE midnight >= TIMESTAMP '2025-09-30'
QUALIFY midnight = min(midnight) OVER (PARTITION BY e.employee_id)
