WITH medians AS (
    SELECT employee_id, time_entry_id, pay_date, job_id, is_premium, rate,
        quantile_disc(rate, 0.5) OVER (PARTITION BY job_id, is_premium) AS median_rate
    FROM pay_summary
    WHERE rate > 0
)
SELECT *, quantile_disc(abs(rate - median_rate), 0.5) OVER (PARTITION BY job_id, is_premium) AS rate_spread
FROM medians
QUALIFY abs(rate - median_rate) > 5 * rate_spread
