-- Bookings with the labels of their codes and their start time.
SELECT b.*, appointment_at::DATE AS appointment_date,
    CASE WHEN regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
        THEN appointment_date + try_cast(start_time AS TIME)
    END AS starts,
    coalesce(a.label, p.label) AS activity, n.label AS anaesthetic, h.label AS hospital, v.label AS service,
    s.label AS status, o.label AS outcome, r.label AS own_reason, d.label AS deferral
FROM bookings b
LEFT JOIN lookup_codes a ON a.code_id = activity_code
LEFT JOIN lookup_codes p ON p.code_id = procedure_code
LEFT JOIN lookup_codes n ON n.code_id = anaesthetic_code
LEFT JOIN lookup_codes h ON h.code_id = hospital_code
LEFT JOIN lookup_codes v ON v.code_id = service_code
LEFT JOIN lookup_codes s ON s.code_id = status_code
LEFT JOIN lookup_codes o ON o.code_id = outcome_code
LEFT JOIN lookup_codes r ON r.code_id = outcome_reason_code
LEFT JOIN lookup_codes d ON d.code_id = deferral_code
