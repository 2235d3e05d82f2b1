-- The newest extract of each activity row.
SELECT * FROM source_activity
WHERE extract_id IN (SELECT max(extract_id) FROM source_activity GROUP BY unique_id)
