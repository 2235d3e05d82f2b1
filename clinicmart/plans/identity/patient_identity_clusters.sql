WITH RECURSIVE held AS (
    SELECT patient_key, id.id_type, lower(rtrim(id.id_value)) AS id_value
    FROM (SELECT patient_key, unnest(identifiers) AS id FROM patients)
),
links AS MATERIALIZED (
    SELECT DISTINCT a.patient_key AS one, b.patient_key AS other
    FROM held a JOIN held b USING (id_type, id_value)
    WHERE id_value <> ''
),
reach AS (
    SELECT patient_key, patient_key AS reached FROM patients
    UNION
    SELECT patient_key, other FROM reach JOIN links ON one = reached
)
SELECT patient_key, min(reached) AS person_key, count(*) AS cluster_size FROM reach GROUP BY patient_key
