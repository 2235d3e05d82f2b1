"""Expected schemas of the warehouse tables, as DDL strings."""

SCHEMAS = {
    "patient_activity": """
        unique_id string, patient_id string, referral_id bigint, activity_id bigint,
        referral_date date, booked_date date, activity_date date,
        activity string, service_name string, appointment_status string, appointment_outcome string,
        outcome_reason string, procedure_performed string, test_results string, source_type string,
        gestation_days int, fee decimal(18,4), mff decimal(18,4), total_fee decimal(18,4),
        pricing_activity string, attended_flag string, treatment_flag string, chargeable_flag string,
        hospital string, hospital_type string, site_code string,
        sex string, age_at_activity int, dob date, ethnicity string, postcode string,
        eligibility_practice string, referral_practice string, patient_practice string, gp_code string,
        eligibility_contract string, commissioner string, monitoring_contract string,
        loaded_at timestamp_ntz
    """,
    "source_activity": """
        extract_id bigint, unique_id string, patient_id string, age_at_activity int, dob date,
        invoice_id string, hospital string, cost_centre string, extracted_at timestamp_ntz
    """,
    "patients": """
        patient_key bigint, forename string, surname string, created_by string,
        identifiers array<struct<id_type: int, id_value: string, merged: boolean>>
    """,
    "referrals": """
        referral_id bigint, patient_key bigint, referred_at timestamp_ntz, service_code bigint,
        created_by string, contracts array<string>,
        forms array<struct<
            form_name: string, form_version: string, form_status: string,
            rie: boolean, created_at: timestamp_ntz
        >>
    """,
    "bookings": """
        booking_id bigint, patient_key bigint, referral_id bigint,
        activity_code bigint, procedure_code bigint, anaesthetic_code bigint, hospital_code bigint,
        service_code bigint, status_code bigint, outcome_code bigint, outcome_reason_code bigint,
        deferral_code bigint, current_history_id bigint,
        appointment_at timestamp_ntz, start_time string, created_at timestamp_ntz, created_by string,
        rie boolean, outpatient_procedures array<string>, inpatient_procedures array<string>
    """,
    "booking_history": """
        history_id bigint, booking_id bigint, appointment_at timestamp_ntz, changed_at timestamp_ntz,
        status_code bigint, status_reason_code bigint, cancel_reason_code bigint, comments string
    """,
    "internal_requests": """
        request_id bigint, patient_key bigint, referral_id bigint,
        team_code bigint, type_code bigint, reason_code bigint, status_code bigint,
        recorded_at timestamp_ntz, staff_forename string, staff_surname string, comments string
    """,
    "employees": """
        employee_id bigint, first_name string, last_name string, display_name string, login_name string,
        original_hire_date date, hire_date date, termination_date date, birth_date date, gender string
    """,
    "employee_records": """
        record_id bigint, employee_id bigint, record_type string,
        effective_start timestamp_ntz, effective_end timestamp_ntz,
        status_name string, reason_name string, employee_number string, group_name string,
        weekly_hours decimal(18,4), manager_id bigint,
        is_primary boolean, job_name string, location_name string, site string, fte decimal(18,4),
        detail string, is_system boolean, pay_code_name string, net_hours decimal(18,4)
    """,
    "pay_summary": """
        employee_id bigint, pay_adjust_id bigint, is_duplicate_time boolean,
        pay_date timestamp_ntz, time_start timestamp_ntz, time_end timestamp_ntz,
        net_hours decimal(18,4), minute_duration int, rate decimal(18,4), pay_amount decimal(18,4),
        is_premium boolean, department_id bigint, job_assignment_id bigint, job_id bigint,
        location_id bigint, pay_category_id bigint, pay_code_id bigint, schedule_id bigint,
        time_entry_id bigint
    """,
    "hr_staging": """
        destination string, batch_date date, source_file string,
        birth_date string, department_id bigint, display_name string, employee_id bigint,
        first_name string, gender string, hire_date string, is_duplicate_time boolean,
        is_premium boolean, job_assignment_id bigint, job_id bigint, last_name string,
        location_id bigint, login_name string, minute_duration int, net_hours decimal(18,4),
        original_hire_date string, pay_adjust_id bigint, pay_amount decimal(18,4),
        pay_category_id bigint, pay_code_id bigint, pay_date string, rate decimal(18,4),
        schedule_id bigint, termination_date string, time_end string, time_entry_id bigint,
        time_start string
    """,
    "lookup_codes": """
        code_id bigint, list_name string, label string, mapped string,
        activity_group string, intervention_type string, larc_type string, match_priority int,
        lsoa string, local_authority string,
        rule_service string, rule_procedure string, rule_previous string, rule_current string
    """,
}
