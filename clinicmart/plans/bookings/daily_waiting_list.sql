-- uses: decoded_bookings, decoded_history
WITH days AS (SELECT unnest(generate_series(DATE '2023-10-01', DATE '2025-10-01', INTERVAL 1 DAY)) AS midnight),
states AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY booking_id ORDER BY changed_at, history_id) AS replaced_at
    FROM decoded_history
    WHERE changed_at IS NOT NULL
)
SELECT midnight::DATE AS census_date, lower(rtrim(b.hospital)) AS hospital, count(*) AS waiting,
    count(*) FILTER (midnight::DATE - b.created_at::DATE > 14) AS waiting_over_14_days
FROM states s
JOIN decoded_bookings b USING (booking_id)
JOIN days ON s.changed_at < midnight AND s.appointment_at >= midnight
WHERE b.rie IS NULL AND lower(rtrim(s.history_status)) = 'booked' AND (replaced_at < midnight) IS NOT TRUE
GROUP BY 1, 2
