-- uses: decoded_bookings
WITH appointments AS (
    SELECT DISTINCT unique_id, activity_id, activity_date, lower(rtrim(appointment_status)) AS row_status
    FROM patient_activity
    WHERE activity_id IS NOT NULL AND lower(rtrim(source_type)) IN ('outpatient', 'outpatient procedure', 'inpatient')
),
compared AS (
    SELECT coalesce(b.booking_id, activity_id) AS booking_id,
        CASE
            WHEN count(unique_id) = 0 THEN if(count(rie) = 0, 'missing_activity', NULL)
            WHEN count(b.booking_id) = 0 THEN 'no_booking'
            WHEN count(rie) > 0 THEN 'void_booking'
            WHEN bool_or(activity_date IS DISTINCT FROM appointment_date) THEN 'date_differs'
            WHEN bool_or(
                coalesce(row_status, '') NOT IN ('dnp', 'deferred') AND row_status IS DISTINCT FROM lower(rtrim(status))
            ) THEN 'status_differs'
        END AS finding,
        count(unique_id) AS activity_rows
    FROM decoded_bookings b
    FULL JOIN appointments ON activity_id = b.booking_id
    GROUP BY 1
)
SELECT * FROM compared WHERE finding IS NOT NULL
