SELECT DISTINCT s.unique_id AS scan_unique_id, t.unique_id AS treatment_unique_id, referral_id, activity_date,
    s.fee AS scan_fee, t.fee AS treatment_fee
FROM patient_activity s
JOIN patient_activity t USING (referral_id, activity_date)
WHERE s.unique_id <> t.unique_id AND lower(rtrim(s.source_type)) = 'ultrasound'
    AND lower(rtrim(t.attended_flag)) = 'y' AND lower(rtrim(t.treatment_flag)) = 'y'
    AND lower(rtrim(t.chargeable_flag)) = 'y'
