-- uses: staged_dates
WITH texts AS (
    SELECT destination, batch_date,
        unnest(['original_hire_date', 'hire_date', 'termination_date', 'birth_date']) AS column_name,
        unnest([original_hire_date, hire_date, termination_date, birth_date]) AS text
    FROM hr_staging WHERE destination = 'employees'
    UNION ALL
    SELECT destination, batch_date,
        unnest(['pay_date', 'time_start', 'time_end']), unnest([pay_date, time_start, time_end])
    FROM hr_staging WHERE destination = 'pay_summary'
)
SELECT destination, batch_date, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(text) - count(moment) AS unreadable_count, min(text) FILTER (moment IS NULL) AS first_unreadable,
    min(moment)::DATE AS earliest, max(moment)::DATE AS latest
FROM texts
LEFT JOIN staged_dates USING (text)
GROUP BY ALL
