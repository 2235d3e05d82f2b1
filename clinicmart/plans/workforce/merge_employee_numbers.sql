WITH RECURSIVE merges AS (
    SELECT row_number() OVER (ORDER BY code_id) AS step, label, mapped
    FROM lookup_codes
    WHERE list_name = 'number_merge' AND label <> '' AND mapped IS NOT NULL
),
rewritten AS (
    SELECT DISTINCT record_id, employee_id, employee_number, employee_number AS merged_number, 0::BIGINT AS done
    FROM employee_records
    WHERE record_type = 'status'
    UNION ALL
    SELECT record_id, employee_id, employee_number,
        regexp_replace(merged_number, regexp_escape(label), replace(mapped, '\', '\\'), 'gi'), step
    FROM rewritten
    JOIN merges ON step = done + 1
)
SELECT record_id, employee_id, employee_number, merged_number,
    count(DISTINCT lower(rtrim(merged_number))) OVER (PARTITION BY employee_id) AS numbers_held
FROM rewritten
WHERE done = (SELECT count(*) FROM merges)
