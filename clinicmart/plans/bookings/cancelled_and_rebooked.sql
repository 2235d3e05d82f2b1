-- uses: decoded_bookings, decoded_history, patient_numbers
WITH live AS (
    SELECT b.*, pointed.history_status AS current_status
    FROM decoded_bookings b
    LEFT JOIN decoded_history pointed ON pointed.history_id = b.current_history_id
    WHERE rie IS NULL AND lower(rtrim(service)) = 'top'
),
report AS (
    SELECT n.patient_id, h.status_reason, h.cancel_reason, h.original_date,
        coalesce(later.appointment_date, b.appointment_date) AS appointment_date, b.activity, b.service,
        coalesce(later.current_status, b.current_status) AS outcome_status
    FROM live b
    JOIN decoded_history h ON h.booking_id = b.booking_id
    LEFT JOIN referrals r ON r.referral_id = b.referral_id
    LEFT JOIN live later ON later.referral_id = r.referral_id
        AND contains(lower(later.activity), 'cons') AND later.appointment_date > b.appointment_date
    LEFT JOIN patient_numbers n ON n.patient_key = b.patient_key AND n.merged IS NULL
    WHERE lower(rtrim(h.history_status)) = 'cancelled' AND lower(rtrim(h.status_reason)) = 'provider cancelled'
        AND lower(rtrim(h.cancel_reason)) = 'capacity management'
        AND h.original_date >= DATE '2025-06-03' AND h.original_date < b.appointment_date
)
SELECT min(r.patient_id) AS patient_id, min(r.status_reason) AS status_reason,
    min(r.cancel_reason) AS cancel_reason, original_date, appointment_date,
    min(r.activity) AS activity, min(r.service) AS service, min(r.outcome_status) AS outcome_status
FROM report r
GROUP BY lower(rtrim(r.patient_id)), original_date, appointment_date,
    lower(rtrim(r.activity)), lower(rtrim(r.outcome_status))
