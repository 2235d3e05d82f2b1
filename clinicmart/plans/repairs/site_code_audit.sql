WITH variants AS (
    SELECT min(a.hospital) AS hospital, min(a.hospital_type) AS hospital_type, min(a.site_code) AS site_code,
        count(*) AS volume, max(activity_date) AS last_activity_date
    FROM patient_activity a
    WHERE lower(rtrim(a.hospital_type)) <> 'other'
    GROUP BY lower(rtrim(a.hospital)), lower(rtrim(a.hospital_type)), lower(rtrim(a.site_code))
)
SELECT *,
    (row_number() OVER (
        PARTITION BY lower(rtrim(hospital))
        ORDER BY volume DESC, last_activity_date DESC NULLS LAST,
            lower(rtrim(site_code)) NULLS FIRST, lower(rtrim(hospital_type))
    ))::INT AS variant_rank
FROM variants
