-- uses: decoded_bookings, decoded_history
WITH resolved AS (
    SELECT booking_id, history_id, status, deferral, instr(deferral, '-') AS p,
        coalesce(if(p = 0, deferral, left(deferral, greatest(p - 2, 0))), outcome, status_reason)
            AS appointment_outcome,
        coalesce(if(p = 0, NULL, substr(deferral, p + 2)), own_reason, cancel_reason) AS outcome_reason
    FROM decoded_bookings
    LEFT JOIN decoded_history USING (booking_id)
    WHERE rie IS NULL
)
SELECT booking_id, history_id,
    CASE
        WHEN regexp_matches(lower(appointment_outcome), 'dnp|did not proceed')
            AND lower(rtrim(status)) <> 'not seen' THEN 'DNP'
        WHEN deferral IS NOT NULL THEN 'Deferred'
        WHEN contains(lower(appointment_outcome), 'dna') THEN 'DNA'
        ELSE status
    END AS appointment_status,
    appointment_outcome, outcome_reason
FROM resolved
