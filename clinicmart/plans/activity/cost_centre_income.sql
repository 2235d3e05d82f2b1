-- uses: newest_extracts
SELECT lower(rtrim(s.hospital)) AS hospital, lower(rtrim(s.cost_centre)) AS cost_centre,
    count(*) AS invoice_lines, count(*) - count(a.unique_id) AS unmatched_lines,
    sum(a.total_fee)::DECIMAL(28, 4) AS total_fee
FROM newest_extracts s
LEFT JOIN (SELECT DISTINCT * FROM patient_activity) a ON a.unique_id = s.unique_id
WHERE s.invoice_id IS NOT NULL
GROUP BY 1, 2
