-- uses: list_entries
WITH extracts AS (
    FROM source_activity
    WHERE lower(rtrim(patient_id)) IN (SELECT folded FROM list_entries WHERE list_name = 'age_patient')
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY extract_id DESC) = 1
)
SELECT a.unique_id, a.hospital, if(site.code_id IS NULL, site_code, site.mapped) AS site_code,
    if(extract_id IS NULL, a.age_at_activity, x.age_at_activity) AS age_at_activity,
    if(extract_id IS NULL, a.dob, x.dob) AS dob,
    if(gp.code_id IS NULL, gp_code, gp.mapped) AS gp_code
FROM patient_activity a
LEFT JOIN list_entries site ON site.list_name = 'site_patch' AND site.folded = lower(rtrim(a.hospital))
LEFT JOIN list_entries gp ON gp.list_name = 'gp_patch' AND gp.folded = lower(rtrim(a.unique_id))
LEFT JOIN extracts x ON x.unique_id = a.unique_id
