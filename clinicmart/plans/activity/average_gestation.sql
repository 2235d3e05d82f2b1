-- uses: list_entries
WITH means AS (
    SELECT strftime(activity_date, '%Y') AS activity_year,
        trunc(avg(gestation_days) FILTER (lower(rtrim(intervention_type)) = 'telemedicine'))::INT AS remote,
        trunc(avg(gestation_days) FILTER (lower(rtrim(intervention_type)) = 'ma treatment'))::INT AS medical,
        trunc(avg(gestation_days) FILTER (lower(rtrim(intervention_type)) = 'surgical'))::INT AS theatre
    FROM patient_activity
    LEFT JOIN list_entries ON list_name = 'activity' AND folded = lower(rtrim(activity))
    WHERE lower(rtrim(treatment_flag)) = 'y' AND lower(rtrim(service_name)) = 'top'
    GROUP BY ALL
)
SELECT activity_year,
    concat(remote // 7, 'w ', remote % 7, 'd') AS telemedicine,
    concat(medical // 7, 'w ', medical % 7, 'd') AS ma_treatment,
    concat(theatre // 7, 'w ', theatre % 7, 'd') AS surgical
FROM means
