-- uses: activity_in_scope
WITH candidates AS (
    SELECT unique_id, activity_id, activity_date, lower(rtrim(procedure_performed)) AS done,
        -- A row without a patient pairs only with itself, and without its price.
        coalesce('patient ' || lower(rtrim(patient_id)), 'row ' || unique_id) AS owner,
        if(patient_id IS NULL, NULL, lower(rtrim(pricing_activity))) AS price
    FROM activity_in_scope
    WHERE lower(rtrim(activity)) IN ('larc', 'larc consultation')
        AND lower(rtrim(appointment_outcome)) NOT IN ('rebook required', 'right care required')
        AND lower(rtrim(source_type)) NOT IN ('medication', 'pathology', 'hiv & syphilis')
),
anchors AS (
    SELECT unique_id, owner, activity_date FROM candidates
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY activity_date, done DESC NULLS LAST, unique_id) = 1
)
SELECT DISTINCT anchors.unique_id,
    replace(i.done, ' insertion', '') AS insertion,
    replace(r.done, ' removal', '') AS removal,
    replace(if(contains(r.price, 'fitting'), r.price, nullif(i.price, 'fitting only')), 'fitting only - ', '')
        AS current_method,
    replace(if(contains(i.price, 'removal'), i.price, r.price), ' removal', '') AS previous_method
FROM anchors
LEFT JOIN (FROM candidates WHERE contains(done, 'insertion')) i USING (owner, activity_date)
LEFT JOIN (FROM candidates WHERE contains(done, 'removal')) r USING (owner, activity_date)
