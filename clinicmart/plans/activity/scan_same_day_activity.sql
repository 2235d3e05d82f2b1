WITH facts AS (SELECT DISTINCT * FROM patient_activity),
companions AS (
    SELECT *,
        CASE
            WHEN lower(rtrim(treatment_flag)) = 'y' AND lower(rtrim(chargeable_flag)) = 'y' THEN 'treatment'
            WHEN lower(rtrim(treatment_flag)) = 'n' AND lower(rtrim(chargeable_flag)) = 'y' THEN 'consultation'
            WHEN lower(rtrim(treatment_flag)) = 'n' AND lower(rtrim(chargeable_flag)) = 'n'
                AND lower(rtrim(appointment_status)) NOT IN ('dnp', 'deferred')
                AND lower(rtrim(source_type)) NOT IN ('inpatient', 'ultrasound')
                AND lower(rtrim(activity))
                    NOT IN ('ma treatment', 'stop <12w (1hr prep)', 'erpc', 'telemedicine collection')
                THEN 'other'
        END AS role
    FROM facts
    WHERE lower(rtrim(attended_flag)) = 'y'
),
chosen AS (
    SELECT s.unique_id AS scan_id, c.*
    FROM facts s
    JOIN companions c
        ON c.referral_id = s.referral_id AND c.activity_date = s.activity_date AND c.unique_id <> s.unique_id
    QUALIFY row_number() OVER (PARTITION BY s.unique_id, c.role ORDER BY c.unique_id) = 1
),
labels(has_consultation, has_treatment, has_other, scan_with_activity) AS (VALUES
    (false, false, false, 'No Activity'),
    (true, false, false, 'Consultation Only'),
    (false, true, false, 'Treatment Only'),
    (true, true, false, 'Consultation and Treatment'),
    (false, false, true, 'Non-Chargable Activity'),
    (true, false, true, 'Consultation and Non-Chargable Activity'),
    (false, true, true, 'Treatment and Non-Chargable Activity'),
    (true, true, true, 'Consultation, Treatment and Non-Chargable Activity')
)
SELECT s.unique_id, s.patient_id, s.referral_id, s.activity_id, s.activity_date, s.activity, s.fee,
    s.eligibility_contract, s.commissioner,
    c.activity AS consultation_activity, c.fee AS consultation_fee,
    t.activity AS treatment_activity, t.fee AS treatment_fee,
    o.activity AS other_activity, o.fee AS other_fee,
    o.appointment_outcome AS other_appointment_outcome, o.appointment_status AS other_appointment_status,
    o.outcome_reason AS other_outcome_reason, o.source_type AS other_source_type,
    scan_with_activity
FROM facts s
LEFT JOIN chosen c ON c.scan_id = s.unique_id AND c.role = 'consultation'
LEFT JOIN chosen t ON t.scan_id = s.unique_id AND t.role = 'treatment'
LEFT JOIN chosen o ON o.scan_id = s.unique_id AND o.role = 'other'
JOIN labels ON has_consultation = (c.activity IS NOT NULL)
    AND has_treatment = (t.activity IS NOT NULL)
    AND has_other = (o.activity IS NOT NULL)
WHERE lower(rtrim(s.source_type)) = 'ultrasound' AND s.activity_date >= DATE '2025-04-01'
