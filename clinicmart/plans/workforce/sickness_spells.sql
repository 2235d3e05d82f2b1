-- uses: approved_absences
WITH sickness AS (
    SELECT DISTINCT * FROM approved_absences WHERE pay_code_name ILIKE '%sick%' AND effective_start < effective_end
),
starts AS (
    SELECT DISTINCT employee_id, effective_start AS spell_start
    FROM sickness s
    WHERE NOT EXISTS (
        FROM sickness o
        WHERE o.employee_id = s.employee_id
            AND o.effective_start < s.effective_start AND o.effective_end >= s.effective_start
    )
)
SELECT s.employee_id, spell_start, max(effective_end) AS spell_end, count(*) AS absences,
    ((spell_end - INTERVAL 1 MICROSECOND)::DATE - spell_start::DATE + 1)::INT AS spell_days
FROM sickness s
ASOF JOIN starts ON starts.employee_id = s.employee_id AND s.effective_start >= starts.spell_start
GROUP BY s.employee_id, spell_start
