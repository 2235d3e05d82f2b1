-- uses: approved_absences
SELECT lower(rtrim(first_name)) AS first_name, is_duplicate_time, pay_date,
    lower(rtrim(pay_code_name)) AS pay_code_name, sum(net_hours)::DECIMAL(28, 4) AS net_hours,
    sum(p.rate)::DECIMAL(28, 4) AS rate, sum(pay_amount)::DECIMAL(28, 4) AS pay_amount
FROM pay_summary p
JOIN employees e ON e.employee_id = p.employee_id
LEFT JOIN approved_absences a
    ON a.employee_id = p.employee_id AND pay_date BETWEEN effective_start AND effective_end - INTERVAL 1 DAY
WHERE p.rate > 0 AND e.first_name IS NOT NULL AND pay_date BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-12-31'
GROUP BY 1, 2, 3, 4
