-- uses: decoded_bookings, list_entries
WITH monthly AS (
    SELECT lower(rtrim(b.hospital)) AS hospital, date_trunc('month', appointment_at)::DATE AS month_start,
        count(*) AS bookings, count(code_id) AS attended,
        count(*) FILTER (lower(rtrim(status)) = 'cancelled') AS cancelled,
        count(*) FILTER (lower(rtrim(status)) = 'dna') AS missed
    FROM decoded_bookings b
    LEFT JOIN list_entries ON list_name = 'attended_status' AND folded = lower(rtrim(status))
    WHERE rie IS NULL AND appointment_at < TIMESTAMP '2025-10-01'
    GROUP BY 1, 2
)
SELECT *,
    (
        SELECT sum(o.missed) / nullif(sum(o.missed + o.attended), 0) FROM monthly o
        WHERE o.hospital IS NOT DISTINCT FROM m.hospital
            AND o.month_start BETWEEN m.month_start - INTERVAL 2 MONTH AND m.month_start
    ) AS missed_rate_3m
FROM monthly m
