-- One row per patient number, with its place among the patient's identifiers.
SELECT patient_key, identifier.id_value AS patient_id, identifier.merged AS merged, number_position
FROM (
    SELECT patient_key, unnest(identifiers) AS identifier, generate_subscripts(identifiers, 1) AS number_position
    FROM patients
)
WHERE identifier.id_type = -1905
