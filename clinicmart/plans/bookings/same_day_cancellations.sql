-- uses: provider_cancellations
SELECT hospital, date_trunc('month', appointment_at)::DATE AS month_start, cancel_reason,
    count(*) AS cancellations, count(DISTINCT booking_id) AS bookings_affected,
    count(*) FILTER (changed_at::DATE = appointment_at::DATE) AS same_day
FROM provider_cancellations
WHERE appointment_at IS NOT NULL
GROUP BY ALL
