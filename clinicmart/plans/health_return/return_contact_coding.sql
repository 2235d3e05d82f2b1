-- uses: activity_in_scope, list_entries, postcode_areas
WITH contacts AS (
    SELECT *, coalesce(eligibility_practice, referral_practice, patient_practice) AS practice,
        regexp_matches(lower(activity), 'phone|tele') AS remote
    FROM activity_in_scope
    WHERE lower(rtrim(source_type)) <> 'medication'
)
SELECT unique_id, site_code AS clinic_id, patient_id,
    coalesce(
        MAP {'female': '2', 'male': '1'}[lower(rtrim(sex))],
        MAP {'top': '2', 'vas': '1'}[lower(rtrim(service_name))],
        'X'
    ) AS gender,
    coalesce(age_at_activity, year(activity_date) - year(dob))::INT AS age,
    ethnicity,
    coalesce(area.lsoa, 'X99999999') AS lsoa,
    coalesce(area.local_authority, 'X99999999') AS local_authority,
    if(practice IS NULL OR invalid.code_id IS NOT NULL, 'V81999', practice) AS gp_practice,
    activity_date AS attendance_date,
    if(remote, '02', '01') AS consultation_medium,
    if(remote, 'A01', 'B01') AS location_type
FROM contacts
LEFT JOIN postcode_areas area ON postcode_key = upper(replace(postcode, ' ', ''))
LEFT JOIN list_entries invalid ON list_name = 'invalid_practice' AND folded = lower(rtrim(practice))
