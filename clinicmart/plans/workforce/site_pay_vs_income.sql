WITH pay AS (
    SELECT date_trunc('month', pay_date)::DATE AS month_start, lower(rtrim(site)) AS site, p.employee_id,
        p.net_hours, pay_amount
    FROM (SELECT *, row_number() OVER () AS pay_row FROM pay_summary) p
    LEFT JOIN employee_records a ON a.employee_id = p.employee_id AND record_type = 'assignment' AND is_primary
        AND pay_date::DATE BETWEEN effective_start AND coalesce(effective_end, 'infinity')
    WHERE pay_date::DATE BETWEEN '2024-01-01' AND '2025-09-30'
    QUALIFY row_number() OVER (PARTITION BY pay_row ORDER BY effective_start DESC, record_id DESC) = 1
),
activity AS (
    SELECT DISTINCT date_trunc('month', activity_date)::DATE AS month_start, lower(rtrim(hospital)) AS site,
        unique_id, if(lower(rtrim(chargeable_flag)) = 'y', total_fee, NULL) AS fee
    FROM patient_activity
    WHERE activity_date BETWEEN '2024-01-01' AND '2025-09-30' AND lower(rtrim(attended_flag)) = 'y'
)
SELECT month_start, site, count(DISTINCT employee_id) AS staff,
    coalesce(sum(net_hours), 0)::DECIMAL(28, 4) AS paid_hours,
    coalesce(sum(pay_amount), 0)::DECIMAL(28, 4) AS pay_amount,
    count(unique_id) AS activities,
    coalesce(sum(fee), 0)::DECIMAL(28, 4) AS income,
    coalesce(sum(pay_amount), 0)::DOUBLE / nullif(sum(fee), 0)::DOUBLE AS pay_share
FROM (FROM pay UNION ALL BY NAME FROM activity)
GROUP BY month_start, site
