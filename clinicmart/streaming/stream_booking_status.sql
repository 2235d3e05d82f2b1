-- uses: decoded_history
SELECT booking_id, history_id, history_status AS status, changed_at, appointment_at,
    count(*) OVER (PARTITION BY booking_id) AS entries,
    count(*) FILTER (lower(rtrim(history_status)) = 'cancelled') OVER (PARTITION BY booking_id) AS cancellations
FROM decoded_history
WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY changed_at DESC NULLS LAST, history_id DESC) = 1
