-- uses: decoded_history
WITH entries AS (
    SELECT booking_id, changed_at, lower(rtrim(history_status)) AS status,
        row_number() OVER (PARTITION BY booking_id ORDER BY changed_at, history_id) AS place,
        row_number() OVER (PARTITION BY booking_id, lower(rtrim(history_status)) ORDER BY changed_at, history_id)
            AS place_in_status
    FROM decoded_history
    WHERE booking_id IS NOT NULL AND changed_at IS NOT NULL
),
periods AS (
    SELECT booking_id, status, min(place) AS first_place, min(changed_at) AS valid_from, count(*) AS entries
    FROM entries
    GROUP BY booking_id, status, place - place_in_status
)
SELECT booking_id, (row_number() OVER in_order)::INT AS period_no, status, valid_from,
    lead(valid_from) OVER in_order AS valid_to, entries
FROM periods
WINDOW in_order AS (PARTITION BY booking_id ORDER BY first_place)
