WITH pathways AS (
    SELECT referral_id,
        string_agg(lower(rtrim(activity)), ' > ' ORDER BY activity_date, lower(rtrim(activity))) AS pathway,
        count(*) AS step_count
    FROM (SELECT DISTINCT * FROM patient_activity)
    WHERE lower(rtrim(attended_flag)) = 'y'
        AND referral_id IS NOT NULL AND activity_date IS NOT NULL AND activity IS NOT NULL
    GROUP BY referral_id
)
SELECT *, count(*) OVER (PARTITION BY pathway) AS referrals_with_pathway FROM pathways
