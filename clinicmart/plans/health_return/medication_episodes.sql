-- uses: activity_in_scope, list_entries, same_day_appointments, medication_links
WITH prescriptions AS (
    SELECT unique_id, lower(rtrim(patient_id)) AS patient, activity_date, larc_type
    FROM activity_in_scope
    LEFT JOIN list_entries ON list_name = 'activity' AND folded = lower(rtrim(activity))
    WHERE lower(rtrim(source_type)) = 'medication'
),
methods AS (
    SELECT m.unique_id, m.larc_type AS current_method, earlier.activity_date AS previous_date,
        coalesce(
            earlier.larc_type,
            CASE chosen_procedure WHEN 'implant removal' THEN 'Implant' WHEN 'iud/ius removal' THEN 'IUD' END
        ) AS previous_method
    FROM prescriptions m
    LEFT JOIN prescriptions earlier ON earlier.patient = m.patient AND earlier.activity_date < m.activity_date
    LEFT JOIN same_day_appointments r ON r.unique_id = m.unique_id AND r.kind = 'removal'
    QUALIFY row_number() OVER (PARTITION BY m.unique_id ORDER BY earlier.activity_date DESC, earlier.unique_id) = 1
)
SELECT medication_links.*, current_method, previous_date, previous_method,
    CASE lower(rtrim(current_method)) = lower(rtrim(previous_method))
        WHEN true THEN '3' WHEN false THEN '2' ELSE '1'
    END AS method_status
FROM medication_links
JOIN methods USING (unique_id)
