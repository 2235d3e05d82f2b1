-- Every readable date text in staging with its value.
WITH texts AS (
    SELECT DISTINCT unnest([
        original_hire_date, hire_date, termination_date, birth_date, pay_date, time_start, time_end
    ]) AS text
    FROM hr_staging
)
SELECT text, try_cast(left(text, 26) AS TIMESTAMP) AS moment
FROM texts
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?)?')
    AND year(moment) >= 1
