-- uses: patient_numbers
WITH entries AS (
    SELECT booking_id, history_id,
        row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC NULLS LAST, history_id DESC) AS age
    FROM booking_history
),
codes AS (
    SELECT booking_id, unnest([
        activity_code, procedure_code, anaesthetic_code, hospital_code, service_code,
        status_code, outcome_code, outcome_reason_code, deferral_code
    ]) AS code_id
    FROM bookings
)
SELECT booking_id, 'unknown_patient' AS issue
FROM bookings ANTI JOIN patients USING (patient_key) WHERE patient_key IS NOT NULL
UNION
SELECT booking_id, 'unknown_referral'
FROM bookings ANTI JOIN referrals USING (referral_id) WHERE referral_id IS NOT NULL
UNION
SELECT booking_id, 'unknown_code' FROM codes ANTI JOIN lookup_codes USING (code_id) WHERE code_id IS NOT NULL
UNION
SELECT booking_id, 'no_history' FROM bookings ANTI JOIN entries USING (booking_id)
UNION
SELECT b.booking_id, 'bad_pointer'
FROM bookings b ANTI JOIN entries e ON e.booking_id = b.booking_id AND e.history_id = b.current_history_id
WHERE current_history_id IS NOT NULL OR b.booking_id IN (SELECT booking_id FROM entries)
UNION
SELECT booking_id, 'stale_pointer'
FROM bookings JOIN entries USING (booking_id) WHERE history_id = current_history_id AND age > 1
UNION
SELECT booking_id, 'many_numbers'
FROM bookings JOIN patient_numbers USING (patient_key) WHERE merged IS NULL GROUP BY booking_id HAVING count(*) > 1
