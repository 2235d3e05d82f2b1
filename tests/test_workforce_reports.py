"""Tests for workforce reports, with hand-computed expectations. All employees are fictional."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from clinicmart import jobs
from clinicmart.functions.dates import Period
from tests.helpers import at, to_multiset, codes, day, write_tables


def record(kind, start="2020-01-01", end=None, employee=1, **fields):
    dates = {"effective_start": start and at(start), "effective_end": end and at(end)}
    return {
        "record_type": kind,
        "employee_id": employee,
        "is_primary": True,
        **dates,
        **fields,
    }


def absence(start, end, pay_code="Sick", status="approved ", **fields):
    return record(
        "absence", start, end, pay_code_name=pay_code, status_name=status, **fields
    )


def pay(date, **fields):
    return {"employee_id": 1, "pay_date": date and at(date), "rate": 10, **fields}


def staff(count):
    return [
        {"employee_id": i, "display_name": f"Person {i}"} for i in range(1, count + 1)
    ]


@pytest.fixture
def source(spark, tmp_path):
    """Return a function that writes source tables, assigning record IDs from 0 and duplicating the first record."""

    def write_source(records=(), **tables):
        records_with_ids = [
            {"record_id": record_id, **fields}
            for record_id, fields in enumerate(records)
        ]
        return write_tables(
            tmp_path, employee_records=records_with_ids[:1] + records_with_ids, **tables
        )

    return write_source


def test_roster_includes_every_combination_of_current_records(spark, source):
    records = [
        record("status", "2025-10-01", weekly_hours=Decimal("37.125")),
        record("status", end="2025-10-01", weekly_hours=10**9),
        record("status", "2025-10-01 00:00:01"),
        record("manager", manager_id=2),
        record("assignment"),
        record("assignment", is_primary=None),
        *(record(kind, employee=2) for kind in ("status", "assignment")),
    ]
    roster_df = jobs.staff_roster_as_of(spark, source(records, employees=staff(2)))
    assert to_multiset(
        roster_df.select(*roster_df.columns[:4], "weekly_hours", "manager_name")
    ) == to_multiset(
        [(1, 0, 3, 4, Decimal("37.13"), "Person 2"), (1, 1, 3, 4, None, "Person 2")]
    )


def test_employees_without_contact_details_are_retained(spark, source):
    records = [
        *(record("address", detail=address) for address in ("Hill", "Hill", "Dale")),
        record("contact", detail="me@home.example", is_system=False),
        record("contact", detail="me@WORK.example", is_system=False),
        record("contact", detail="unknown@home.example"),
        record("identification", detail="LEGACY-1"),
    ]
    assert to_multiset(
        jobs.staff_contact_details(spark, source(records, employees=staff(2)))
    ) == to_multiset(
        [
            (1, "Hill", "me@home.example", None),
            (1, "Dale", "me@home.example", None),
            (2, None, None, None),
        ]
    )


def test_skewed_employee_join_is_distributed_across_partitions(spark, source):
    record_types = ("address", "contact", "identification")
    records = [
        record(kind, detail=str(i), is_system=False)
        for kind in record_types
        for i in range(200)
    ]
    details_df = jobs.staff_contact_details(spark, source(records, employees=staff(2)))
    partition_sizes = [
        row["count"]
        for row in details_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200**3 + 1
    assert len(partition_sizes) == 4 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


def test_employee_number_merges_replace_substrings_in_order(spark, source):
    merges = [("v1", "W1"), ("w1", "X$1"), ("", "never"), ("X", None), ("Y", "V1")]
    records = [
        record("status", employee_number=number)
        for number in ("V1", "x$1 ", "V10", "Y", None)
    ]
    lookup_codes = codes(
        number_merge=[{"label": old, "mapped": new} for old, new in merges]
    )
    merged_df = jobs.merge_employee_numbers(
        spark, source(records, lookup_codes=lookup_codes)
    )
    assert [row[3:] for row in sorted(merged_df.collect())] == [
        (new, 3) for new in ("X$1", "x$1 ", "X$10", "V1", None)
    ]


def test_more_than_ten_thousand_merges_are_all_applied(spark, source):
    lookup_codes = codes(
        number_merge=[
            {"label": f"<{step}>", "mapped": f"<{step + 1}>"} for step in range(10_001)
        ]
    )
    merged_df = jobs.merge_employee_numbers(
        spark,
        source([record("status", employee_number="<0>")], lookup_codes=lookup_codes),
    )
    assert [row.merged_number for row in merged_df.collect()] == ["<10001>"]


def test_management_chains_resolve_to_root_or_are_flagged_as_cycles(spark, source):
    manager_edges = [(2, 5), (2, 1), (3, 2), (1, 99), (4, 5), (5, 4), (6, 4)]
    employees = [
        {**employee, "termination_date": day("2025-10-08")} for employee in staff(3)
    ] + staff(6)[3:]
    tables = source(
        [
            record("manager", employee=employee_id, manager_id=manager_id)
            for employee_id, manager_id in manager_edges
        ],
        employees=employees,
    )
    expected_chains = [(1, None, 1, 0, False), (2, 1, 1, 1, False), (3, 2, 1, 2, False)]
    expected_cycles = [
        (employee_id, manager_id, None, None, True)
        for employee_id, manager_id in manager_edges[-3:]
    ]
    assert to_multiset(jobs.management_chain(spark, tables)) == to_multiset(
        expected_chains + expected_cycles
    )
    expected_spans = [
        (1, 1, 2, 2),
        (2, 1, 1, 1),
        (3, 0, 0, 0),
        (4, 2, 2, 0),
        (5, 1, 2, 0),
        (6, 0, 0, 0),
    ]
    assert to_multiset(jobs.manager_span(spark, tables)) == to_multiset(expected_spans)


def test_overlap_check_compares_against_max_preceding_end_date(spark, source):
    intervals = [
        (1, 10),
        (3, 4),
        (10, 11),
        (12, 13),
        (16, None),
        (20, 21),
        (2, 1),
        (None, 9),
    ]
    records = [
        record("status", *(date and f"2025-01-{date:02}" for date in interval))
        for interval in intervals
    ]
    issues_df = jobs.effective_date_overlaps(spark, source(records)).select(
        "record_id", "issue", "gap_days"
    )
    overlaps = [(record_id, "overlap", None) for record_id in (1, 2, 5)]
    assert to_multiset(issues_df) == to_multiset(
        [*overlaps, (4, "gap", 2), (6, "invalid", None), (7, "invalid", None)]
    )


def test_history_reverts_to_older_record_when_newer_record_expires(spark, source):
    records = [
        record("status", "2020-01-01", "2022-12-31", status_name="Active"),
        record("status", "2021-06-01", "2021-06-30", status_name="loses the tie"),
        record("status", "2021-06-01", "2021-06-30 18:00", status_name="On Leave"),
        record("status", "2022-06-01", "2023-06-30", status_name="ACTIVE "),
        record("status", "2023-07-01 09:00", status_name="Active"),
        record("status", None, status_name="undated"),
        record("manager", "2019-01-01", "2020-01-31", manager_id=7),
        record("assignment", "2024-03-02", site="after the day"),
        record("assignment", is_primary=False, site="second job"),
        record("manager", employee=2, manager_id=7),
    ]
    history = jobs.employment_history(
        spark, source(records), as_of=day("2024-03-01")
    ).collect()
    assert to_multiset(
        (str(row[1]), str(row[2]), row.status_name, row.manager_id, row.site)
        for row in history
    ) == to_multiset(
        [
            ("2020-01-01", "2020-01-31", "active", 7, None),
            ("2020-02-01", "2021-05-31", "active", None, None),
            ("2021-06-01", "2021-06-30", "on leave", None, None),
            ("2021-07-01", "2023-06-30", "active", None, None),
            ("2023-07-02", "None", "active", None, None),
        ]
    )


def test_sick_days_are_counted_once_at_effective_site_while_employed(spark, source):
    records = [
        absence("2024-01-30 23:00", "2024-02-02"),
        absence("2024-02-01", "2024-02-02 00:01"),
        absence("2024-02-10", "2024-02-20"),
        record("status", status_name="Active"),
        record("status", "2024-02-11", status_name="Terminated"),
        record("assignment", end="2024-02-01", site="Hub "),
        record("status", "2024-01-31", employee=2, status_name="On Leave"),
        record("status", employee=3),
    ]
    rates_df = jobs.sickness_absence_rates(
        spark, source(records), period=Period.parse("2024-01-22..2024-02-11")
    )
    january = day("2024-01-01")
    february = day("2024-02-01")
    assert to_multiset(rates_df) == to_multiset(
        [
            (january, "hub", 1, 1, 10, 2, 0.2),
            (january, None, 1, 0, 1, 0, 0.0),
            (february, "hub", 1, 1, 1, 1, 1.0),
            (february, None, 2, 1, 20, 2, 0.1),
        ]
    )


def test_sickness_spells_and_overlapping_pay(spark, source):
    records = [
        absence("2024-03-01", "2024-03-03", "Unpaid SICK"),
        absence("2024-03-03", "2024-03-03 12:00"),
        absence("2024-03-04", "2024-03-09", status="Denied"),
        absence("2024-03-04", "2024-03-09", "Holiday"),
    ]
    shifts = {
        "02-29 23:59": 1,
        "03-01": 8,
        "03-02": 0,
        "03-02 08:00": -2,
        "03-03": None,
        "03-03 12:00": 4,
        "03-05": 1,
    }
    pay_rows = [
        pay(f"2024-{start}", time_start=at(f"2024-{start}"), pay_amount=amount)
        for start, amount in shifts.items()
    ]
    tables = source(records, pay_summary=pay_rows)
    assert to_multiset(jobs.sickness_spells(spark, tables)) == to_multiset(
        [(1, at("2024-03-01"), at("2024-03-03 12:00"), 2, 3)]
    )
    sick_pay_df = jobs.sick_pay_check(spark, tables).drop(
        "employee_id", "pay_code_name"
    )
    assert to_multiset(sick_pay_df) == to_multiset(
        [(0, 2, 0, 8, True), (1, 0, 0, 0, False)]
    )
    assert [
        row.time_start for row in jobs.shifts_during_sickness(spark, tables).collect()
    ] == [at("2024-03-01")]
    assert jobs.shifts_during_sickness(
        spark, tables, period=Period.parse("2025-01-01..2025-12-31")
    ).isEmpty()


def test_weekly_hours_use_contract_effective_on_monday_and_deduplicate_pay(
    spark, source
):
    records = [
        record("status", "2025-01-06", weekly_hours=10),
        record("status", "2025-01-07", weekly_hours=30),
    ]
    pay_rows = [
        *[pay("2025-01-06", net_hours=8, pay_amount=80)] * 3,
        pay("2025-01-12 23:00", net_hours=4),
        pay("2025-01-07", net_hours=50, is_duplicate_time=True),
        pay("2025-01-08", net_hours=50, rate=0),
        pay("2025-01-13"),
        pay("2025-01-05", net_hours=1),
    ]
    tables = source(records, pay_summary=pay_rows)
    assert to_multiset(
        jobs.contracted_hours_check(spark, tables).drop("employee_id")
    ) == to_multiset(
        [
            (day("2024-12-30"), 1, 1, None, None),
            (day("2025-01-06"), 12, 2, 10, 2),
            (day("2025-01-13"), 0, 1, 30, -30),
        ]
    )
    assert to_multiset(jobs.doubled_pay(spark, tables)) == to_multiset(
        [(day("2025-01-01"), 1, 2, 16, 160)]
    )


def test_rate_is_outlier_only_beyond_five_median_absolute_deviations(spark, source):
    rates_by_job = {1: [9, 10, 10, 11, 15, 16, 0], None: [7, 7, 8]}
    pay_rows = [
        pay(None, job_id=job_id, rate=rate)
        for job_id, rates in rates_by_job.items()
        for rate in rates
    ]
    outliers_df = jobs.pay_rate_outliers(spark, source(pay_summary=pay_rows))
    result_df = outliers_df.select("job_id", "rate", "median_rate", "rate_spread")
    assert to_multiset(result_df) == to_multiset([(1, 16, 10, 1), (None, 8, 7, 0)])


def test_detects_changes_between_pay_batches(spark, source):
    batches = {
        "2025-09-30": [(1, 8), (2, 8), (3, None), (4, 8)],
        "2025-10-01": [(1, 8), (1, 8), (2, 7), (3, None), (5, None)],
    }
    staging_rows = [
        {
            "destination": "pay_summary",
            "batch_date": day(batch_date),
            "time_entry_id": entry_id,
            "net_hours": hours,
        }
        for batch_date, entries in batches.items()
        for entry_id, hours in entries
    ]
    changes_df = jobs.pay_batch_changes(spark, source(hr_staging=staging_rows)).drop(
        "old_amount", "new_amount"
    )
    assert to_multiset(changes_df) == to_multiset(
        [(2, "changed", 8, 7), (4, "removed", 8, None), (5, "added", None, None)]
    )


def test_service_ends_early_only_for_past_termination_without_rehire(spark, source):
    termination_dates = {
        1: "2024-02-29",
        2: "2024-02-29",
        3: "2024-02-29",
        4: "2025-10-02",
        5: None,
    }
    employees = [
        {
            "employee_id": employee_id,
            "hire_date": day("2020-01-31"),
            "termination_date": date and day(date),
        }
        for employee_id, date in termination_dates.items()
    ]
    records = [
        record("status", employee=employee_id, status_name="TERMINATED ")
        for employee_id in (1, 4, 5)
    ]
    records.append(
        record("status", end="2024-06-01", employee=2, status_name="Terminated")
    )
    service_df = jobs.length_of_service(spark, source(records, employees=employees))
    result_df = service_df.select(
        "employee_id", "service_end", "whole_years", "extra_months", "extra_days"
    )
    ongoing_service = [
        (employee_id, day("2025-10-01"), 5, 8, 1) for employee_id in (2, 3, 4, 5)
    ]
    assert to_multiset(result_df) == to_multiset(
        [(1, day("2024-02-29"), 4, 1, 0), *ongoing_service]
    )


def test_pay_is_attributed_to_latest_primary_assignment_and_joined_to_site_income(
    spark, source
):
    records = [
        record("assignment", site="North "),
        record("assignment", "2025-03-09 12:00", "2025-03-20", site="South"),
        record("assignment", "2025-03-01", site="Second job", is_primary=False),
    ]
    pay_dates = [
        "2025-02-28 23:00",
        "2025-03-09 18:00",
        "2025-03-10",
        "2025-03-10",
        "2025-03-31 23:00",
    ]
    pay_rows = [pay(date, net_hours=1, pay_amount=10) for date in pay_dates] + [
        pay("2025-03-05", employee_id=None)
    ]
    visit = {
        "activity_date": day("2025-03-31"),
        "attended_flag": "y",
        "chargeable_flag": "Y",
        "total_fee": 80,
    }
    visits = [{"unique_id": "a", "hospital": "NORTH", **visit}] * 2 + [
        {"unique_id": "b", **visit}
    ]
    tables = source(records, pay_summary=pay_rows, patient_activity=visits)
    report_df = jobs.site_pay_vs_income(
        spark, tables, period=Period.parse("2025-03-01..2025-03-31")
    )
    assert to_multiset(report_df.drop("month_start")) == to_multiset(
        [
            ("north", 1, 2, 20, 1, 80, 0.25),
            ("south", 1, 2, 20, 0, 0, None),
            (None, 0, 0, 0, 1, 80, 0.0),
        ]
    )
