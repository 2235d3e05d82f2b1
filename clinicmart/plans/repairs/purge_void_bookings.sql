WITH void AS (
    SELECT booking_id FROM bookings LEFT JOIN patients USING (patient_key)
    WHERE rie OR lower(rtrim(forename)) = 'dummyforename' OR lower(rtrim(surname)) = 'dummysurname'
)
SELECT coalesce(b.booking_id, h.booking_id) AS booking_id,
    count(b.booking_id) > 0 AS has_booking, count(history_id) AS history_rows
FROM (FROM bookings ANTI JOIN void USING (booking_id)) b
FULL JOIN (FROM booking_history ANTI JOIN void USING (booking_id)) h ON h.booking_id = b.booking_id
GROUP BY 1
