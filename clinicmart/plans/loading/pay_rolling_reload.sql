-- uses: staged_pay
SELECT * FROM pay_summary WHERE pay_date IS NULL OR pay_date < TIMESTAMP '2025-06-23'
UNION ALL
SELECT * EXCLUDE (batch_date, readable) FROM staged_pay WHERE batch_date = DATE '2025-10-01' AND readable
