-- uses: records_by_day, sickness_spells
WITH days AS (
    SELECT s.employee_id, s.day, a.site,
        EXISTS (
            FROM sickness_spells p
            WHERE p.employee_id = s.employee_id AND p.spell_start < s.day + 1 AND p.spell_end > s.day
        ) AS sick
    FROM records_by_day s
    LEFT JOIN records_by_day a ON a.employee_id = s.employee_id AND a.day = s.day AND a.record_type = 'assignment'
    WHERE s.record_type = 'status' AND s.status_name <> 'terminated' AND s.day BETWEEN '2024-01-01' AND '2025-09-30'
)
SELECT date_trunc('month', day)::DATE AS month_start, site,
    count(DISTINCT employee_id) AS staff, count(DISTINCT employee_id) FILTER (sick) AS staff_sick,
    count(*) AS employed_days, count(*) FILTER (sick) AS sick_days, sick_days / employed_days AS sickness_rate
FROM days
GROUP BY month_start, site
