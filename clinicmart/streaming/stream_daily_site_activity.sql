SELECT activity_date, lower(rtrim(hospital)) AS hospital, count(*) AS activities,
    count(*) FILTER (lower(rtrim(attended_flag)) = 'y') AS attended,
    count(*) FILTER (lower(rtrim(attended_flag)) = 'y' AND lower(rtrim(treatment_flag)) = 'y') AS treatments,
    sum(total_fee)::DECIMAL(28, 4) AS total_fee
FROM (SELECT DISTINCT * FROM patient_activity)
GROUP BY 1, 2
