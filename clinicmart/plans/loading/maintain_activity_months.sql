-- uses: repaired_activity
WITH stored AS (
    SELECT DISTINCT unique_id, date_trunc('month', activity_date)::DATE AS month_start, total_fee,
        CASE WHEN loaded_at < '2025-09-01' THEN 1 WHEN loaded_at < '2025-10-01' THEN 2 ELSE 3 END AS loaded_by,
        unique_id IN (SELECT unique_id FROM (FROM repaired_activity EXCEPT FROM patient_activity)) AS repaired
    FROM patient_activity
)
SELECT run_no::INTEGER AS run_no, month_start, count(*) AS row_count, sum(total_fee)::DECIMAL(28, 4) AS total_fee,
    count(*) FILTER (loaded_by = run_no OR run_no = 4 AND repaired) AS rows_changed,
    rows_changed > 0 AS files_changed
FROM stored
JOIN range(1, 5) runs(run_no) ON loaded_by <= run_no
GROUP BY runs.run_no, month_start
