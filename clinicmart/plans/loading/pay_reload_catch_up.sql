-- uses: staged_pay
WITH ever_loaded AS (
    SELECT DATE '-infinity' AS loaded_on, pay_date, net_hours, pay_amount FROM pay_summary
    UNION ALL
    SELECT batch_date, pay_date, net_hours, pay_amount FROM staged_pay WHERE readable
),
batches AS (SELECT DISTINCT batch_date FROM staged_pay)
SELECT pay_date::DATE AS pay_day, count(*) AS row_count,
    sum(net_hours)::DECIMAL(28, 4) AS net_hours, sum(pay_amount)::DECIMAL(28, 4) AS pay_amount
FROM ever_loaded
ANTI JOIN batches ON batch_date > loaded_on AND pay_date >= batch_date - 100
GROUP BY 1
