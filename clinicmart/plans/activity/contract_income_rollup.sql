WITH charged AS (
    SELECT DISTINCT unique_id, lower(rtrim(commissioner)) AS commissioner,
        lower(rtrim(eligibility_contract)) AS eligibility_contract,
        date_trunc('month', activity_date)::DATE AS month_start, fee, mff, total_fee
    FROM patient_activity
    WHERE lower(rtrim(attended_flag)) = 'y' AND lower(rtrim(chargeable_flag)) = 'y'
)
SELECT (grouping(commissioner) + grouping(eligibility_contract) + grouping(month_start))::INT AS total_level,
    commissioner, eligibility_contract, month_start, count(*) AS activities,
    sum(fee)::DECIMAL(28, 4) AS fee, sum(mff)::DECIMAL(28, 4) AS mff, sum(total_fee)::DECIMAL(28, 4) AS total_fee
FROM charged
GROUP BY ROLLUP (commissioner, eligibility_contract, month_start)
HAVING count(*) > 0
