-- uses: decoded_bookings, decoded_history, patient_numbers, booking_outcomes
WITH outpatient AS (
    SELECT booking_id, unnest(outpatient_procedures) AS done, generate_subscripts(outpatient_procedures, 1) AS place
    FROM bookings
),
inpatient AS (
    SELECT booking_id, unnest(inpatient_procedures) AS done, generate_subscripts(inpatient_procedures, 1) AS place
    FROM bookings
)
SELECT
    concat(
        row_number() OVER (PARTITION BY b.booking_id ORDER BY h.history_id, number_position, o.place, i.place),
        if(o.place > 0, 'OPP', if(i.place > 0, 'IPP', 'OP')),
        b.booking_id
    ) AS unique_id,
    b.booking_id, h.history_id, n.patient_id, r.referral_id, r.referred_at::DATE AS referral_date,
    b.created_at::DATE AS booked_date, b.appointment_date AS activity_date, h.original_date,
    b.activity, b.hospital, b.service, b.anaesthetic, h.history_status, h.status_reason, h.cancel_reason,
    pointed.history_status AS current_status, if(h.history_id = b.current_history_id, 'Y', 'N') AS is_current,
    coalesce(o.done, i.done) AS procedure_performed,
    if(o.place > 0, 'Outpatient Procedure', if(i.place > 0, 'Inpatient', 'Outpatient')) AS source_type,
    x.appointment_status, x.appointment_outcome, x.outcome_reason
FROM decoded_bookings b
JOIN booking_outcomes x ON x.booking_id = b.booking_id
LEFT JOIN decoded_history h ON h.history_id = x.history_id
LEFT JOIN decoded_history pointed ON pointed.history_id = b.current_history_id
LEFT JOIN patient_numbers n ON n.patient_key = b.patient_key AND n.merged IS NULL
LEFT JOIN referrals r ON r.referral_id = b.referral_id
LEFT JOIN outpatient o ON o.booking_id = b.booking_id
LEFT JOIN inpatient i ON i.booking_id = b.booking_id
