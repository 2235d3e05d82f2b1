-- uses: activity_in_scope, list_entries
-- The insertion, removal and other appointment chosen for each prescription.
SELECT m.unique_id, kind, a.unique_id AS chosen_id, lower(rtrim(a.activity)) AS chosen_activity,
    lower(rtrim(a.procedure_performed)) AS chosen_procedure
FROM activity_in_scope m
JOIN activity_in_scope a
    ON lower(rtrim(a.patient_id)) = lower(rtrim(m.patient_id)) AND a.activity_date = m.activity_date
JOIN (VALUES ('insert'), ('removal'), ('other')) kinds(kind)
    ON if(
        kind = 'other',
        NOT regexp_matches(lower(coalesce(a.procedure_performed, '')), 'insert|removal'),
        contains(lower(a.procedure_performed), kind)
    )
LEFT JOIN list_entries e ON e.list_name = 'activity' AND e.folded = lower(rtrim(a.activity))
WHERE lower(rtrim(m.source_type)) = 'medication'
    AND lower(rtrim(a.source_type)) NOT IN ('medication', 'pathology', 'hiv & syphilis')
    AND lower(rtrim(a.activity)) <> 'pre assessment'
QUALIFY row_number() OVER (
    PARTITION BY m.unique_id, kind
    ORDER BY CASE kind WHEN 'insert' THEN a.activity_id WHEN 'other' THEN coalesce(match_priority, 3) END NULLS FIRST,
        a.unique_id
) = 1
