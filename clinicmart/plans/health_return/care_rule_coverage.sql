-- uses: care_rule_patterns
WITH cases AS (
    SELECT count(DISTINCT unique_id) AS n,
        list_transform(
            [service_name, activity, procedure_performed, NULL, NULL],
            lambda value: coalesce('=' || lower(rtrim(value)), 'null')
        ) AS tested
    FROM patient_activity
    GROUP BY tested
),
matches AS MATERIALIZED (
    SELECT tested, n, code_id, code_id = min(code_id) OVER (PARTITION BY tested) AS wins
    FROM cases
    JOIN care_rule_patterns
        ON list_bool_and(list_transform(patterns, lambda pattern, i: regexp_full_match(tested[i], pattern)))
)
SELECT code_id, mapped AS care_code,
    coalesce(sum(n), 0)::BIGINT AS rows_matched, coalesce(sum(n) FILTER (wins), 0)::BIGINT AS rows_won
FROM care_rule_patterns
LEFT JOIN matches USING (code_id)
GROUP BY code_id, mapped
UNION ALL
SELECT NULL, NULL, coalesce(sum(n), 0)::BIGINT, coalesce(sum(n), 0)::BIGINT
FROM cases ANTI JOIN matches USING (tested)
