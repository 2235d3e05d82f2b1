-- uses: activity_in_scope, list_entries, medication_episodes, procedure_episodes, care_rule_patterns
WITH readings AS MATERIALIZED (
    SELECT c.unique_id, coalesce(m.method_status, p.method_status) AS method_status,
        coalesce(m.current_method, p.current_method) AS method, p.care_code AS procedure_code,
        list_transform(
            [c.service_name, c.activity, c.procedure_performed, m.previous_method, m.current_method],
            lambda value: coalesce('=' || lower(rtrim(value)), 'null')
        ) AS tested
    FROM activity_in_scope c
    LEFT JOIN medication_episodes m ON m.appointment_unique_id = c.unique_id
    LEFT JOIN procedure_episodes p ON p.unique_id = c.unique_id
    WHERE lower(rtrim(c.source_type)) <> 'medication'
),
winners AS (
    SELECT tested, mapped AS rule_code
    FROM (SELECT DISTINCT tested FROM readings)
    JOIN care_rule_patterns
        ON list_bool_and(list_transform(patterns, lambda pattern, i: regexp_full_match(tested[i], pattern)))
    QUALIFY row_number() OVER (PARTITION BY tested ORDER BY code_id) = 1
)
SELECT unique_id, method_status, if(code_id IS NULL, method, mapped) AS main_method,
    coalesce(rule_code, procedure_code) AS care_code
FROM readings
LEFT JOIN winners USING (tested)
LEFT JOIN list_entries ON list_name = 'method_code' AND folded = lower(rtrim(method))
QUALIFY row_number() OVER (
    PARTITION BY unique_id ORDER BY method_status DESC NULLS LAST, main_method NULLS FIRST, care_code DESC NULLS LAST
) = 1
