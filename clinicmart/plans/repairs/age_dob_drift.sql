-- uses: newest_extracts
SELECT lower(rtrim(a.patient_id)) AS patient_id, count(*) AS rows_compared,
    count(*) FILTER (a.age_at_activity IS DISTINCT FROM x.age_at_activity) AS age_differences,
    count(*) FILTER (a.dob IS DISTINCT FROM x.dob) AS dob_differences,
    count(*) FILTER (
        x.age_at_activity IS NULL AND a.age_at_activity IS NOT NULL OR x.dob IS NULL AND a.dob IS NOT NULL
    ) AS would_erase
FROM (SELECT DISTINCT * FROM patient_activity) a
JOIN newest_extracts x USING (unique_id)
GROUP BY 1
HAVING age_differences + dob_differences > 0
