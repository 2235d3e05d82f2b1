-- uses: upcoming_treatments, valid_consultations, consultation_forms
SELECT t.booking_id, patient_id, referral_id, t.activity, treatment_status, treatment_start,
    c.activity AS consultation_activity, c.status AS consultation_status, c.starts AS consultation_start,
    c.created_by AS consultation_booked_by, form_status
FROM upcoming_treatments t
LEFT JOIN (
    SELECT DISTINCT ON (referral_id) * FROM valid_consultations
    ORDER BY appointment_date DESC, starts DESC NULLS LAST, booking_id DESC
) c USING (referral_id)
LEFT JOIN (
    SELECT DISTINCT ON (referral_id) * FROM consultation_forms ORDER BY created_at DESC, form_status NULLS FIRST
) USING (referral_id)
