-- uses: site_code_audit
WITH winners AS (
    FROM site_code_audit QUALIFY variant_rank = 1 AND count(*) OVER (PARTITION BY lower(rtrim(hospital))) > 1
)
SELECT unique_id, a.hospital,
    if(w.hospital IS NULL, a.hospital_type, w.hospital_type) AS hospital_type,
    if(w.hospital IS NULL, a.site_code, w.site_code) AS site_code
FROM patient_activity a
LEFT JOIN winners w ON lower(rtrim(w.hospital)) = lower(rtrim(a.hospital))
