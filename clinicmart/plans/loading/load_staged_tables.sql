-- uses: list_entries, staged_employees, staged_pay
WITH control AS (
    SELECT folded AS table_name,
        if(folded = 'pay_summary' AND lower(rtrim(mapped)) = 'rolling', 'rolling', 'full') AS load_mode
    FROM list_entries
    WHERE list_name = 'load_control' AND folded IN ('employees', 'pay_summary')
),
all_rows(table_name, kind, in_window) AS (
    SELECT 'employees', 'stored', NULL FROM employees
    UNION ALL
    SELECT 'pay_summary', 'stored', pay_date >= TIMESTAMP '2025-06-23' FROM pay_summary
    UNION ALL
    SELECT 'employees', if(readable, 'loaded', 'rejected'), NULL FROM staged_employees WHERE batch_date = '2025-10-01'
    UNION ALL
    SELECT 'pay_summary', if(readable, 'loaded', 'rejected'), NULL FROM staged_pay WHERE batch_date = '2025-10-01'
)
SELECT table_name, load_mode,
    count(*) FILTER (kind = 'stored') AS rows_before,
    count(*) FILTER (kind = 'stored' AND (load_mode = 'full' OR in_window)) AS rows_deleted,
    count(*) FILTER (kind = 'loaded') AS rows_loaded,
    count(*) FILTER (kind = 'rejected') AS rows_rejected,
    rows_before - rows_deleted + rows_loaded AS rows_after
FROM control
LEFT JOIN all_rows USING (table_name)
GROUP BY table_name, load_mode
