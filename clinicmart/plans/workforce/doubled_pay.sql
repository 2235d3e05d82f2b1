SELECT date_trunc('month', pay_date)::DATE AS month_start, count(DISTINCT employee_id) AS employees,
    count(*) AS extra_rows, sum(net_hours)::DECIMAL(28, 4) AS extra_hours, sum(pay_amount)::DECIMAL(28, 4) AS extra_pay
FROM (FROM pay_summary EXCEPT ALL SELECT DISTINCT * FROM pay_summary)
GROUP BY 1
