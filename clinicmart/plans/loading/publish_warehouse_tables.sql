-- uses: list_entries, staged_employees, staged_pay, leaver_candidates, repaired_activity
WITH nights(night) AS (VALUES (DATE '2025-09-29'), (DATE '2025-09-30'), (DATE '2025-10-01')),
loads AS (
    SELECT night AS batch_date, folded AS name, lower(rtrim(mapped)) = 'rolling' AS rolling
    FROM nights, list_entries
    WHERE night > '2025-09-29' AND list_name = 'load_control'
),
staff AS MATERIALIZED (
    FROM nights, employees WHERE night NOT IN (SELECT batch_date FROM loads WHERE name = 'employees')
    UNION ALL
    SELECT * EXCLUDE (readable) FROM staged_employees
    WHERE readable AND batch_date IN (SELECT batch_date FROM loads WHERE name = 'employees')
),
pay AS (
    SELECT * EXCLUDE (added_on)
    FROM nights, (
        SELECT DATE '2025-09-29' AS added_on, * FROM pay_summary
        UNION ALL
        SELECT * EXCLUDE (readable) FROM staged_pay
        WHERE readable AND batch_date IN (SELECT batch_date FROM loads WHERE name = 'pay_summary')
    )
    WHERE added_on <= night AND NOT EXISTS (
        FROM loads
        WHERE name = 'pay_summary' AND batch_date > added_on AND batch_date <= night
            AND (rolling IS NOT TRUE OR pay_date >= batch_date - 100)
    )
),
activity AS (
    FROM nights, patient_activity WHERE night < '2025-10-01'
    UNION ALL
    SELECT DATE '2025-10-01', * FROM repaired_activity
),
ledger AS (
    FROM nights, (
        SELECT DISTINCT e.employee_id, e.first_name, e.last_name, e.display_name, job_name AS description,
            site AS office, e.login_name AS e_mail, job_name AS job_title, location_name AS department,
            regexp_replace(group_name, ' colleague', '', 'gi') AS company, boss.display_name AS manager,
            leaver_date, 'Leaving Permanently' AS leaving_type, midnight AS created_at
        FROM leaver_candidates c
        JOIN staff e ON e.employee_id = c.employee_id AND e.night = midnight
        LEFT JOIN staff boss ON boss.employee_id = c.manager_id AND boss.night = midnight
        WHERE midnight >= TIMESTAMP '2025-09-30'
        QUALIFY midnight = min(midnight) OVER (PARTITION BY e.employee_id)
    )
    WHERE created_at <= night
),
contents(table_name, night, content) AS MATERIALIZED (
    SELECT 'employees', night, row(*COLUMNS(* EXCLUDE (night)))::VARCHAR FROM staff
    UNION ALL SELECT 'pay_summary', night, row(*COLUMNS(* EXCLUDE (night)))::VARCHAR FROM pay
    UNION ALL SELECT 'patient_activity', night, row(*COLUMNS(* EXCLUDE (night)))::VARCHAR FROM activity
    UNION ALL SELECT 'leaver_ledger', night, row(*COLUMNS(* EXCLUDE (night)))::VARCHAR FROM ledger
),
balances AS (
    SELECT table_name, night, count(*) FILTER (sign = 1) AS copies, sum(sign) AS balance
    FROM (SELECT *, 1 AS sign FROM contents UNION ALL SELECT table_name, night + 1, content, -1 FROM contents)
    GROUP BY table_name, night, content
),
layouts(table_name, column_names) AS (
    SELECT 'employees', string_agg(column_name, ',') FROM (DESCRIBE employees)
    UNION ALL SELECT 'pay_summary', string_agg(column_name, ',') FROM (DESCRIBE pay_summary)
    UNION ALL SELECT 'patient_activity', string_agg(column_name, ',') FROM (DESCRIBE patient_activity)
    UNION ALL SELECT 'leaver_ledger', 'employee_id,first_name,last_name,display_name,description,office,e_mail,'
        || 'job_title,department,company,manager,leaver_date,leaving_type,created_at'
)
SELECT night AS run_date, table_name, column_names, coalesce(sum(copies), 0)::BIGINT AS row_count,
    sum(greatest(balance, 0))::BIGINT AS rows_added, sum(greatest(-balance, 0))::BIGINT AS rows_removed
FROM nights
CROSS JOIN layouts
LEFT JOIN balances USING (table_name, night)
WHERE night > '2025-09-29'
GROUP BY ALL
