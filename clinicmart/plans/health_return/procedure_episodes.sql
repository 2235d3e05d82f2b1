-- uses: procedure_pairs
SELECT *,
    CASE coalesce(previous_method = current_method, insertion = removal)
        WHEN true THEN '3' WHEN false THEN '2' ELSE if(insertion IS NOT NULL, '1', NULL)
    END AS method_status,
    CASE
        WHEN insertion IS NOT NULL OR removal IS NULL THEN '01'
        WHEN previous_method = 'ius' THEN '20'
        WHEN previous_method = 'iud' THEN '21'
        WHEN 'implant' IN (previous_method, removal) THEN '19'
        ELSE if(previous_method IS NULL, '00', '01')
    END AS care_code
FROM procedure_pairs
WHERE (contains(previous_method, 'fitting') OR contains(current_method, 'removal')) IS NOT TRUE
