WITH periods AS (
    SELECT DISTINCT record_id, employee_id, record_type,
        effective_start::DATE AS first_day, coalesce(effective_end::DATE, DATE '9999-12-31') AS last_day
    FROM employee_records
    WHERE record_type IN ('status', 'manager', 'address') OR record_type = 'assignment' AND is_primary
),
valid AS (FROM periods WHERE first_day <= last_day),
compared AS (
    SELECT p.record_id, employee_id, record_type, (p.first_day - max(earlier.last_day) - 1)::INT AS days_between
    FROM valid p
    JOIN valid earlier USING (employee_id, record_type)
    WHERE (earlier.first_day, earlier.record_id) < (p.first_day, p.record_id)
    GROUP BY p.record_id, employee_id, record_type, p.first_day
)
SELECT record_id, employee_id, record_type, if(days_between < 0, 'overlap', 'gap') AS issue,
    if(days_between < 0, NULL, days_between) AS gap_days
FROM compared
WHERE days_between <> 0
UNION ALL
SELECT record_id, employee_id, record_type, 'invalid', NULL FROM periods ANTI JOIN valid USING (record_id)
