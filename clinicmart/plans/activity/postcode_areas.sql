-- The areas of each postcode, with blanks as null.
SELECT upper(replace(label, ' ', '')) AS postcode_key,
    CASE WHEN trim(lsoa) <> '' THEN lsoa END AS lsoa,
    CASE WHEN trim(local_authority) <> '' THEN local_authority END AS local_authority
FROM lookup_codes
WHERE list_name = 'postcode'
QUALIFY row_number() OVER (PARTITION BY upper(replace(label, ' ', '')) ORDER BY code_id) = 1
