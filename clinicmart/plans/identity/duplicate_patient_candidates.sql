WITH members AS (
    SELECT dob, upper(replace(postcode, ' ', '')) AS postcode_key, lower(rtrim(a.patient_id)) AS patient_id,
        count(DISTINCT unique_id) AS volume, max(activity_date) AS last_date
    FROM patient_activity a
    WHERE rtrim(a.patient_id) <> '600000000' AND dob > DATE '1900-01-01' AND regexp_matches(postcode, '[0-9]')
    GROUP BY 1, 2, 3
)
SELECT dob, postcode_key, patient_id, count(*) OVER (PARTITION BY dob, postcode_key) AS group_size,
    first_value(patient_id) OVER (
        PARTITION BY dob, postcode_key ORDER BY volume DESC, last_date DESC NULLS LAST, patient_id
    ) AS keep_patient_id
FROM members
QUALIFY group_size > 1
