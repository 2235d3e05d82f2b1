-- uses: decoded_bookings, decoded_history
-- The history entries in which the provider cancelled a live booking.
SELECT booking_id, h.appointment_at, h.changed_at,
    lower(rtrim(b.hospital)) AS hospital, lower(rtrim(h.cancel_reason)) AS cancel_reason
FROM decoded_history h
JOIN decoded_bookings b USING (booking_id)
WHERE b.rie IS NULL
    AND lower(rtrim(history_status)) = 'cancelled' AND lower(rtrim(status_reason)) = 'provider cancelled'
