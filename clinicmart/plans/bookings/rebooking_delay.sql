-- uses: decoded_bookings
WITH live AS (
    SELECT booking_id, patient_key, appointment_date, lower(rtrim(status)) IN ('cancelled', 'dna', 'not seen') AS lost
    FROM decoded_bookings
    WHERE rie IS NULL AND appointment_at IS NOT NULL
)
SELECT b.booking_id, b.patient_key, b.appointment_date, n.booking_id AS next_booking_id,
    n.appointment_date AS next_date, (n.appointment_date - b.appointment_date)::INT AS delay_days
FROM live b
LEFT JOIN live n ON n.patient_key = b.patient_key AND NOT n.lost AND n.appointment_date > b.appointment_date
WHERE b.lost
QUALIFY row_number() OVER (PARTITION BY b.booking_id ORDER BY n.appointment_date, n.booking_id) = 1
