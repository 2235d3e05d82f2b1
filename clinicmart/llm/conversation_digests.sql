WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), placed AS (
    SELECT *, row_number() OVER in_order AS place, role IS DISTINCT FROM lag(role) OVER in_order AS opens,
        CASE WHEN role = 'assistant' THEN text ELSE '' END AS loss
    FROM turns
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
)
SELECT conv_id,
    count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
    sum(length(loss))::BIGINT AS loss_chars,
    sha256(string_agg(loss, '' ORDER BY place)) AS loss_sha256,
    sum(
        length(CASE WHEN opens THEN '<|im_start|>' || role || chr(10) || '<|im_end|>' || chr(10) ELSE '<|im_sep|>' END)
        + length(text) + len(regexp_extract_all(text, '<\\*\|'))
    )::BIGINT AS formatted_chars,
    count(*) FILTER (opens) AS n_messages
FROM placed
GROUP BY conv_id
