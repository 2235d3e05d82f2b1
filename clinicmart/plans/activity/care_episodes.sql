WITH attended AS (
    SELECT DISTINCT unique_id, lower(rtrim(patient_id)) AS patient, activity_date, referral_id, total_fee
    FROM patient_activity
    WHERE lower(rtrim(attended_flag)) = 'y' AND patient_id IS NOT NULL AND activity_date IS NOT NULL
),
gaps AS (
    SELECT *, activity_date - lag(activity_date) OVER (PARTITION BY patient ORDER BY activity_date, unique_id) AS gap
    FROM attended
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 20) OVER (PARTITION BY patient ORDER BY activity_date, unique_id) AS episode
    FROM gaps
)
SELECT patient AS patient_id, episode::INT AS episode_no,
    min(activity_date) AS first_date, max(activity_date) AS last_date,
    count(*) AS activities, count(DISTINCT referral_id) AS referrals, sum(total_fee)::DECIMAL(28, 4) AS total_fee
FROM numbered
GROUP BY patient, episode
