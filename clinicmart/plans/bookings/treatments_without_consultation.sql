-- uses: upcoming_treatments, valid_consultations
SELECT booking_id, patient_id, referral_id, activity, treatment_status, treatment_start
FROM upcoming_treatments
ANTI JOIN valid_consultations USING (referral_id)
