WITH all_rows(table_name, layout, dated) AS (
    SELECT 'patient_activity', 'months', activity_date FROM patient_activity
    UNION ALL SELECT 'pay_summary', 'months', pay_date FROM pay_summary
    UNION ALL SELECT 'internal_requests', 'months', recorded_at FROM internal_requests
    UNION ALL SELECT 'bookings', 'buckets', NULL FROM bookings
    UNION ALL SELECT 'booking_history', 'buckets', NULL FROM booking_history
    UNION ALL SELECT 'employees', 'buckets', NULL FROM employees
    UNION ALL SELECT 'employee_records', 'buckets', NULL FROM employee_records
    UNION ALL SELECT 'source_activity', 'plain', NULL FROM source_activity
    UNION ALL SELECT 'patients', 'plain', NULL FROM patients
    UNION ALL SELECT 'referrals', 'plain', NULL FROM referrals
    UNION ALL SELECT 'hr_staging', 'plain', NULL FROM hr_staging
    UNION ALL SELECT 'lookup_codes', 'plain', NULL FROM lookup_codes
)
SELECT table_name, layout, date_trunc('month', dated)::DATE AS month_start, count(*) AS row_count
FROM all_rows
GROUP BY ALL
