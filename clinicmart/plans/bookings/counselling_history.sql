-- uses: decoded_bookings, decoded_history, patient_numbers
SELECT n.patient_id, h.status_reason, h.cancel_reason, h.original_date, b.appointment_date, b.activity, b.service,
    pointed.history_status AS current_status, if(h.history_id = b.current_history_id, 'Y', 'N') AS is_current
FROM decoded_bookings b
JOIN decoded_history h ON h.booking_id = b.booking_id
LEFT JOIN decoded_history pointed ON pointed.history_id = b.current_history_id
LEFT JOIN patient_numbers n ON n.patient_key = b.patient_key AND n.merged IS NULL
WHERE b.rie IS NULL
    AND lower(rtrim(b.activity)) IN ('counselling pre-treatment', 'counselling post treatment')
    AND h.original_date BETWEEN DATE '2025-05-03' AND DATE '2025-06-06'
