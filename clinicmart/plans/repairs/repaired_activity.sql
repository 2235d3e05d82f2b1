-- uses: repair_activity
-- The activity table with all its columns after the repair.
SELECT a.* REPLACE (r.site_code AS site_code, r.age_at_activity AS age_at_activity, r.dob AS dob, r.gp_code AS gp_code)
FROM patient_activity a
JOIN (SELECT DISTINCT * FROM repair_activity) r ON r.unique_id = a.unique_id
