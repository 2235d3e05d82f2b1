-- uses: staged_employees
SELECT * EXCLUDE (batch_date, readable) FROM staged_employees WHERE batch_date = DATE '2025-10-01' AND readable
