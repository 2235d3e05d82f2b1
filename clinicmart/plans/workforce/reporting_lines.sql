-- uses: current_records
-- Each employee with their manager, once for everyone who is above them; with null if nobody is.
WITH RECURSIVE managers AS (
    SELECT e.employee_id, boss.employee_id AS manager_id
    FROM employees e
    LEFT JOIN current_records m ON m.employee_id = e.employee_id AND m.record_type = 'manager'
    LEFT JOIN employees boss ON boss.employee_id = m.manager_id
    QUALIFY row_number() OVER (PARTITION BY e.employee_id ORDER BY effective_start DESC, record_id DESC) = 1
),
lines AS (
    SELECT employee_id, manager_id, manager_id AS above FROM managers
    UNION
    SELECT l.employee_id, l.manager_id, m.manager_id
    FROM lines l
    JOIN managers m ON m.employee_id = l.above AND m.manager_id IS NOT NULL
)
SELECT * FROM lines
