-- uses: health_activity_return
SELECT clinic_id, main_method, care_activity_1, count(*) AS contacts,
    count(*) FILTER (initial_contact = 'Y') AS initial_contacts,
    min(attendance_date) AS first_date, max(attendance_date) AS last_date
FROM health_activity_return
GROUP BY ALL
