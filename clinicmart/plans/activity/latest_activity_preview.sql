SELECT (row_number() OVER (ORDER BY loaded_at DESC, activity_date DESC NULLS LAST, unique_id))::INT AS row_position,
    unique_id, patient_id, activity_date, activity, hospital, loaded_at
FROM (SELECT DISTINCT * FROM patient_activity)
QUALIFY row_position <= 100
