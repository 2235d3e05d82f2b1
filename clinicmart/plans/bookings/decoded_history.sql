-- History entries with the labels of their codes.
SELECT h.*, appointment_at::DATE AS original_date,
    s.label AS history_status, r.label AS status_reason, c.label AS cancel_reason
FROM booking_history h
LEFT JOIN lookup_codes s ON s.code_id = status_code
LEFT JOIN lookup_codes r ON r.code_id = status_reason_code
LEFT JOIN lookup_codes c ON c.code_id = cancel_reason_code
