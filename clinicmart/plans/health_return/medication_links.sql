-- uses: activity_in_scope, same_day_appointments
WITH prescriptions AS (
    SELECT m.*, coalesce(i.chosen_id, r.chosen_id, o.chosen_id) AS same_day_id, o.chosen_activity AS other_activity
    FROM activity_in_scope m
    LEFT JOIN same_day_appointments i ON i.unique_id = m.unique_id AND i.kind = 'insert'
    LEFT JOIN same_day_appointments r ON r.unique_id = m.unique_id AND r.kind = 'removal'
    LEFT JOIN same_day_appointments o ON o.unique_id = m.unique_id AND o.kind = 'other'
    WHERE lower(rtrim(m.source_type)) = 'medication'
),
nearby AS (
    SELECT m.unique_id, first(t.unique_id ORDER BY abs(t.activity_date - m.activity_date), t.unique_id) AS nearby_id
    FROM prescriptions m
    JOIN activity_in_scope t ON t.referral_id = m.referral_id
    WHERE lower(rtrim(t.source_type)) NOT IN ('medication', 'pathology', 'hiv & syphilis') AND (
        other_activity = 'telemedicine collection' AND t.activity_date >= m.activity_date - 14
            AND lower(rtrim(t.activity)) = 'telemedicine ma'
        OR other_activity IS NULL AND t.activity_date >= m.activity_date - 20
            AND lower(rtrim(t.activity)) IN ('telemedicine ma', 'ma treatment', 'larc')
    )
    GROUP BY m.unique_id
)
SELECT unique_id, patient_id, activity_date, coalesce(nearby_id, same_day_id) AS appointment_unique_id
FROM prescriptions
LEFT JOIN nearby USING (unique_id)
WHERE appointment_unique_id IS NOT NULL
