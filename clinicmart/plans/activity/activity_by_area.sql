-- uses: postcode_areas
WITH treated AS (
    SELECT DISTINCT unique_id, coalesce(local_authority, 'X99999999') AS area, activity_date,
        lower(rtrim(patient_id)) AS patient, lower(rtrim(hospital)) AS site
    FROM patient_activity
    LEFT JOIN postcode_areas ON postcode_key = upper(replace(postcode, ' ', ''))
    WHERE lower(rtrim(attended_flag)) = 'y' AND lower(rtrim(treatment_flag)) = 'y'
)
SELECT area AS local_authority, count(*) AS treatments, count(DISTINCT patient) AS patients,
    (
        SELECT site FROM treated o WHERE o.area = t.area AND site IS NOT NULL
        GROUP BY site ORDER BY count(*) DESC, max(activity_date) DESC NULLS LAST, site LIMIT 1
    ) AS main_hospital
FROM treated t
GROUP BY area
