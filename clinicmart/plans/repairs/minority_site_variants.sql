-- uses: site_code_audit
SELECT lower(rtrim(v.hospital)) AS hospital, lower(rtrim(v.hospital_type)) AS hospital_type,
    lower(rtrim(v.site_code)) AS site_code, v.volume, v.last_activity_date,
    lower(rtrim(w.site_code)) AS main_site_code, lower(rtrim(w.hospital_type)) AS main_hospital_type,
    w.volume AS main_volume, w.volume - v.volume AS volume_difference
FROM site_code_audit v
JOIN site_code_audit w ON lower(rtrim(w.hospital)) = lower(rtrim(v.hospital))
WHERE v.variant_rank > 1 AND w.variant_rank = 1
