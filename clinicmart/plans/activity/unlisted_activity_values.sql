WITH used AS (
    SELECT activity_date, unnest(['hospital', 'activity', 'postcode']) AS list_name,
        unnest([lower(rtrim(hospital)), lower(rtrim(activity)), upper(replace(postcode, ' ', ''))]) AS value
    FROM patient_activity
),
listed AS (
    SELECT list_name, if(list_name = 'postcode', upper(replace(label, ' ', '')), lower(rtrim(label))) AS value
    FROM lookup_codes
)
SELECT list_name, value, count(*) AS row_count, min(activity_date) AS first_date, max(activity_date) AS last_date
FROM used
ANTI JOIN listed USING (list_name, value)
WHERE value IS NOT NULL
GROUP BY ALL
