-- The entry that holds for each folded label of each list.
SELECT lower(rtrim(label)) AS folded, *
FROM lookup_codes
WHERE label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY list_name, lower(rtrim(label)) ORDER BY code_id) = 1
