WITH spans AS (
    SELECT employee_id, hire_date,
        CASE
            WHEN termination_date <= DATE '2025-10-01' AND employee_id IN (
                SELECT employee_id FROM employee_records
                WHERE record_type = 'status' AND lower(rtrim(status_name)) = 'terminated' AND effective_end IS NULL
            ) THEN termination_date
            ELSE DATE '2025-10-01'
        END AS service_end
    FROM employees
),
counted AS (
    SELECT *,
        list_max([
            m FOR m IN range((service_end - hire_date) // 28 + 1) IF hire_date + to_months(m::INT) <= service_end
        ])::INT AS months
    FROM spans
)
SELECT employee_id, service_end, round((service_end - hire_date) / 365.25, 2)::DECIMAL(10, 2) AS service_years,
    months // 12 AS whole_years, months % 12 AS extra_months,
    (service_end - (hire_date + to_months(months))::DATE)::INT AS extra_days
FROM counted
