-- uses: decoded_requests
SELECT request_id, location, team, recorded_at, replace(q.comments, chr(10), '|') AS comments
FROM decoded_requests q
WHERE regexp_matches(lower(q.comments), 'save|system')
