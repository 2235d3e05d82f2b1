-- Each test of each care rule as a regular expression, to be matched with 'null' or with '=' and the folded value.
SELECT code_id, mapped,
    list_transform(
        [rule_service, label, rule_procedure, rule_previous, rule_current],
        lambda test: CASE
            WHEN test IS NULL THEN '(?s).*'
            WHEN lower(rtrim(test)) = '<null>' THEN 'null'
            ELSE '(?s)=' || replace(regexp_escape(lower(rtrim(test))), '\%', '.*')
        END
    ) AS patterns
FROM lookup_codes
WHERE list_name = 'care_rule'
