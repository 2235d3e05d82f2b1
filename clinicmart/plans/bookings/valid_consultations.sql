-- uses: decoded_bookings, list_entries
-- Consultations of the last six months or ahead that were neither cancelled nor missed.
SELECT c.*
FROM decoded_bookings c
JOIN list_entries ON list_name = 'activity' AND folded = lower(rtrim(activity))
WHERE appointment_date >= DATE '2025-04-01' AND lower(rtrim(activity_group)) = 'consultation'
    AND folded <> 'vas treatment' AND lower(rtrim(status)) NOT IN ('cancelled', 'dna')
