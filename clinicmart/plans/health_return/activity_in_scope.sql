-- uses: list_entries
-- Distinct attended activity of the return's year at the group's own sites.
SELECT DISTINCT * FROM patient_activity
WHERE activity_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
    AND lower(rtrim(appointment_status)) IN (SELECT folded FROM list_entries WHERE list_name = 'attended_status')
    AND lower(rtrim(hospital)) IN (
        SELECT folded FROM list_entries WHERE list_name = 'hospital' AND lower(rtrim(mapped)) <> 'external'
    )
