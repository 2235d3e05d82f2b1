-- uses: staged_dates
-- Staged employees in the target's types, and whether all their dates were readable.
SELECT batch_date, employee_id, first_name, last_name, display_name, login_name,
    o.moment::DATE AS original_hire_date, h.moment::DATE AS hire_date,
    t.moment::DATE AS termination_date, b.moment::DATE AS birth_date, gender,
    [o.text, h.text, t.text, b.text]
        IS NOT DISTINCT FROM [s.original_hire_date, s.hire_date, s.termination_date, s.birth_date] AS readable
FROM hr_staging s
LEFT JOIN staged_dates o ON o.text = s.original_hire_date
LEFT JOIN staged_dates h ON h.text = s.hire_date
LEFT JOIN staged_dates t ON t.text = s.termination_date
LEFT JOIN staged_dates b ON b.text = s.birth_date
WHERE destination = 'employees'
