"""Tests for report results, ordering and parameters, with hand-computed expectations. All people are fictional."""

from decimal import Decimal

from clinicmart import jobs
from clinicmart.functions.dates import Period
from tests.helpers import at, to_multiset, codes, day, write_tables


def test_same_day_activity_excludes_self_match_but_counts_other_scans(spark, tmp_path):
    def make_scan(unique_id, referral_id):
        flags = {"attended_flag": "Y", "treatment_flag": "N", "chargeable_flag": "Y"}
        activity_fields = {
            "activity": "Scan",
            "source_type": "Ultrasound",
            "activity_date": day("2024-01-01"),
        }
        return {
            "unique_id": unique_id,
            "referral_id": referral_id,
            **flags,
            **activity_fields,
        }

    rows = [
        make_scan("alone", 1),
        make_scan("alone", 1),
        make_scan("a", 2),
        make_scan("b", 2),
        make_scan("x", None),
        make_scan("y", None),
    ]
    source = write_tables(tmp_path, patient_activity=rows)
    labelled_df = jobs.scan_same_day_activity(spark, source, since=day("2024-01-01"))
    assert dict(labelled_df.select("unique_id", "scan_with_activity").collect()) == {
        **dict.fromkeys(["alone", "x", "y"], "No Activity"),
        **dict.fromkeys(["a", "b"], "Consultation Only"),
    }
    assert jobs.scan_same_day_activity(spark, source, since=day("2024-01-02")).isEmpty()


def test_pay_is_counted_once_per_matching_absence(spark, tmp_path):
    absence = {
        "employee_id": 1,
        "record_type": "absence",
        "status_name": "Approved",
        "pay_code_name": "Sick",
    }
    intervals = [
        ("2025-03-03", "2025-03-05"),
        ("2025-03-04", "2025-03-05"),
        ("2025-03-05", "2025-03-05 12:00"),
    ]
    source = write_tables(
        tmp_path,
        employees=[
            {"employee_id": 1, "first_name": "Ana"},
            {"employee_id": 2, "first_name": "Ben"},
        ],
        employee_records=[
            {
                "record_id": record_id,
                "effective_start": at(start),
                "effective_end": at(end),
                **absence,
            }
            for record_id, (start, end) in enumerate(intervals)
        ],
        pay_summary=[
            {
                "employee_id": employee_id,
                "pay_date": at(f"2025-03-0{pay_day}"),
                "rate": Decimal(pay_day),
            }
            for employee_id in (1, 2)
            for pay_day in (3, 4, 5, 6)
        ],
    )
    report_df = jobs.worked_vs_absence(
        spark, source, first_name="ANA", period=Period.parse("2025-03-01..2025-03-05")
    )
    rows = [
        (row.pay_date.day, row.pay_code_name, row.rate) for row in report_df.collect()
    ]
    assert rows == [(3, "sick", 3), (5, None, 5), (4, "sick", 8)]


def test_rebooking_returns_later_consultations_or_falls_back_to_booking(
    spark, tmp_path
):
    labels = [
        "TOP",
        "Cancelled",
        "Provider Cancelled",
        "Capacity Management",
        "Scan",
        "Phone Consultation",
    ]
    top, cancelled, by_provider, capacity, scan, consultation = range(1, 7)
    bookings = [
        (1, scan, "07-10"),
        (1, consultation, "07-10"),
        (1, consultation, "07-11"),
        (1, consultation, "07-12"),
    ]
    cancellation = {
        "status_code": cancelled,
        "status_reason_code": by_provider,
        "cancel_reason_code": capacity,
    }
    cancellation["appointment_at"] = at("2025-07-01")
    source = write_tables(
        tmp_path,
        lookup_codes=codes(any=labels),
        referrals=[{"referral_id": 1}, {"referral_id": 2}],
        bookings=[
            {
                "booking_id": booking_id,
                "referral_id": referral_id,
                "activity_code": activity_code,
                "service_code": top,
            }
            | {"appointment_at": at(f"2025-{date}")}
            for booking_id, (referral_id, activity_code, date) in enumerate(
                [*bookings, (2, scan, "07-20")]
            )
        ],
        booking_history=[
            {"history_id": n, "booking_id": n, **cancellation} for n in (0, 4)
        ],
    )
    rows = jobs.cancelled_and_rebooked(spark, source).collect()
    assert sorted(row.appointment_date.day for row in rows) == [11, 12, 20]
    assert jobs.cancelled_and_rebooked(spark, source, since=day("2025-07-02")).isEmpty()


def test_not_seen_status_takes_precedence_over_did_not_proceed(spark, tmp_path):
    not_seen, seen, did_not_proceed, held = range(1, 5)
    bookings = [
        {"booking_id": 1, "status_code": not_seen, "outcome_code": did_not_proceed},
        {"booking_id": 2, "status_code": seen, "outcome_code": did_not_proceed},
        {
            "booking_id": 3,
            "status_code": seen,
            "outcome_code": did_not_proceed,
            "deferral_code": held,
        },
        {"booking_id": 4, "status_code": seen, "rie": False},
    ]
    lookup_codes = codes(any=["Not Seen", "Seen", "DNP", "Held - Unwell"])
    outcomes_df = jobs.booking_outcomes(
        spark, write_tables(tmp_path, bookings=bookings, lookup_codes=lookup_codes)
    )
    assert to_multiset(outcomes_df) == to_multiset(
        [
            (1, None, "Not Seen", "DNP", None),
            (2, None, "DNP", "DNP", None),
            (3, None, "Deferred", "Held", "Unwell"),
        ]
    )


def test_treatments_without_consultation_are_sorted_by_start_time(spark, sample_tables):
    rows = jobs.treatments_without_consultation(
        spark, sample_tables, as_of=day("2025-10-03")
    ).collect()
    start_times = [row.treatment_start for row in rows if row.treatment_start]
    assert start_times == sorted(start_times)
    assert start_times[0] >= at("2025-10-03")


def test_upcoming_treatments_filters_by_channel(spark, awkward_tables):
    rows = jobs.upcoming_treatments(
        spark, awkward_tables, as_of=day("2025-01-01"), channel="Desk"
    ).collect()
    assert {row.referral_created_by.lower().strip() for row in rows} == {"desk"}


def test_request_queue_applies_custom_filters(spark, awkward_tables):
    filters = {
        "since": day("2025-07-01"),
        "location": "a",
        "team": "b c",
        "type_contains": "CALL",
    }
    rows = jobs.internal_request_queue(spark, awkward_tables, **filters).collect()
    assert {(row.location, row.team, row.request_type) for row in rows} == {
        ("A", "B C", "Callback")
    }
    assert min(row.request_date for row in rows) >= day("2025-07-01")


def test_comment_search_uses_custom_terms(spark, awkward_tables):
    rows = jobs.request_comment_search(spark, awkward_tables, terms=("✔",)).collect()
    assert {row.comments.lower().strip() for row in rows} == {"not\r|saved ✔"}


def test_previous_quarter_is_derived_from_as_of_date(spark, awkward_tables):
    rows = jobs.previous_quarter_requests(
        spark, awkward_tables, as_of=day("2025-08-15")
    ).collect()
    assert {(row.quarter_start, row.quarter_end) for row in rows} == {
        (day("2025-04-01"), day("2025-06-30"))
    }


def test_headcount_for_shorter_period_matches_filtered_full_result(
    spark, sample_tables
):
    period = Period.parse("2025-01-15..2025-04-29")
    expected_df = jobs.monthly_headcount(spark, sample_tables).filter(
        period.holds("month_end")
    )
    assert to_multiset(
        jobs.monthly_headcount(spark, sample_tables, period=period)
    ) == to_multiset(expected_df)
