-- uses: patient_identity_clusters
WITH records AS MATERIALIZED (FROM patients JOIN patient_identity_clusters USING (patient_key)),
names AS (
    SELECT person_key,
        max_by(forename, patient_key) FILTER (lower(rtrim(forename)) NOT IN ('', 'dummyforename')) AS forename,
        max_by(surname, patient_key) FILTER (lower(rtrim(surname)) NOT IN ('', 'dummysurname')) AS surname
    FROM records
    GROUP BY person_key
),
held AS (
    SELECT person_key, bool_or(id.merged) AS merged
    FROM (SELECT person_key, unnest(identifiers) AS id FROM records)
    WHERE id.id_type IS NOT NULL AND rtrim(id.id_value) <> ''
    GROUP BY person_key, id.id_type, lower(rtrim(id.id_value))
)
SELECT p.patient_key, coalesce(n.forename, p.forename) AS forename, coalesce(n.surname, p.surname) AS surname,
    (SELECT count(*) FROM held WHERE person_key = p.patient_key) AS identifiers_held,
    (SELECT count(*) FROM held WHERE person_key = p.patient_key AND merged) AS identifiers_merged,
    (SELECT count(*) FROM referrals JOIN records USING (patient_key) WHERE person_key = p.patient_key) AS referrals,
    (SELECT count(*) FROM bookings JOIN records USING (patient_key) WHERE person_key = p.patient_key) AS bookings,
    (
        SELECT count(*) FROM internal_requests JOIN records USING (patient_key) WHERE person_key = p.patient_key
    ) AS requests
FROM patients p
JOIN names n ON n.person_key = p.patient_key
