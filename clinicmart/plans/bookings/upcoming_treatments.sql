-- uses: decoded_bookings, list_entries, patient_numbers
SELECT booking_id, patient_id, b.referral_id, activity, status AS treatment_status, starts AS treatment_start,
    p.created_by AS patient_created_by, r.created_by AS referral_created_by
FROM decoded_bookings b
JOIN referrals r ON r.referral_id = b.referral_id
JOIN list_entries ON list_name = 'activity' AND folded = lower(rtrim(activity))
LEFT JOIN patients p ON p.patient_key = b.patient_key
LEFT JOIN patient_numbers n ON n.patient_key = b.patient_key
WHERE appointment_date >= DATE '2025-10-01' AND lower(rtrim(status)) = 'booked'
    AND lower(rtrim(r.created_by)) = 'portal_api'
    AND lower(rtrim(activity_group)) = 'treatment' AND folded NOT IN ('vas treatment', 'vas re-op')
