-- uses: list_entries
WITH progress AS (
    SELECT r.referral_id, lower(rtrim(s.label)) AS service, date_trunc('month', referred_at)::DATE AS month_start,
        bool_or(lower(rtrim(e.activity_group)) = 'consultation') AS was_consulted,
        min(activity_date - referred_at::DATE) FILTER (lower(rtrim(treatment_flag)) = 'y') AS wait
    FROM referrals r
    LEFT JOIN lookup_codes s ON s.code_id = r.service_code
    LEFT JOIN patient_activity a
        ON a.referral_id = r.referral_id AND lower(rtrim(attended_flag)) = 'y' AND activity_date >= referred_at::DATE
    LEFT JOIN list_entries e ON e.list_name = 'activity' AND e.folded = lower(rtrim(activity))
    GROUP BY ALL
),
ranked AS (
    SELECT *, count(wait) OVER (PARTITION BY service, month_start ORDER BY wait) AS not_above,
        count(wait) OVER (PARTITION BY service, month_start) AS waits
    FROM progress
)
SELECT service, month_start, count(*) AS referrals, count(*) FILTER (was_consulted) AS consulted,
    count(wait) AS treated,
    (min(wait) FILTER (not_above * 2 >= waits))::INT AS median_wait,
    (min(wait) FILTER (not_above * 10 >= waits * 9))::INT AS p90_wait
FROM ranked
GROUP BY service, month_start
