-- uses: staged_dates
-- Staged pay in the target's types, and whether all its dates were readable.
SELECT batch_date, employee_id, pay_adjust_id, is_duplicate_time,
    d.moment AS pay_date, a.moment AS time_start, z.moment AS time_end,
    net_hours, minute_duration, rate, pay_amount, is_premium, department_id, job_assignment_id, job_id,
    location_id, pay_category_id, pay_code_id, schedule_id, time_entry_id,
    [d.text, a.text, z.text] IS NOT DISTINCT FROM [s.pay_date, s.time_start, s.time_end] AS readable
FROM hr_staging s
LEFT JOIN staged_dates d ON d.text = s.pay_date
LEFT JOIN staged_dates a ON a.text = s.time_start
LEFT JOIN staged_dates z ON z.text = s.time_end
WHERE destination = 'pay_summary'
