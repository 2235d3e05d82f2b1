-- Requests with their labels, and the team label split into location and team.
SELECT q.*, y.label AS request_type, r.label AS request_reason, s.label AS request_status,
    if(contains(t.label, ' -'), trim(split_part(t.label, ' -', 1)), t.label) AS location,
    if(contains(t.label, ' -'), trim(replace(regexp_extract(t.label, '(?s) (-.*)', 1), '- ', '')), t.label) AS team
FROM internal_requests q
LEFT JOIN lookup_codes t ON t.code_id = team_code
LEFT JOIN lookup_codes y ON y.code_id = type_code
LEFT JOIN lookup_codes r ON r.code_id = reason_code
LEFT JOIN lookup_codes s ON s.code_id = status_code
