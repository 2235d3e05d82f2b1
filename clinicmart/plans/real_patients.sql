-- The patients with two names, neither of which marks a test record.
SELECT patient_key FROM patients
WHERE lower(rtrim(forename)) <> 'dummyforename' AND lower(rtrim(surname)) <> 'dummysurname'
