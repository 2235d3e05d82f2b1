-- uses: approved_absences
SELECT record_id, a.employee_id, pay_code_name, count(pay_date) AS pay_rows,
    coalesce(sum(net_hours), 0)::DECIMAL(28, 4) AS paid_hours,
    coalesce(sum(pay_amount), 0)::DECIMAL(28, 4) AS paid_amount,
    pay_code_name ILIKE '%unpaid%' AND paid_amount > 0 AS paid_while_unpaid
FROM (SELECT DISTINCT * FROM approved_absences WHERE pay_code_name ILIKE '%sick%') a
LEFT JOIN pay_summary p
    ON p.employee_id = a.employee_id AND pay_date BETWEEN effective_start AND effective_end - INTERVAL 1 DAY
GROUP BY record_id, a.employee_id, pay_code_name
