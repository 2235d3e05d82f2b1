"""Tests for staged loads: row retention, validation and failure recovery."""

import pytest
from pyspark.sql.types import StructType

from clinicmart import jobs
from clinicmart.functions.dates import to_utc_ntz
from clinicmart.operators.conform import conform_to_schema, has_unparseable_date
from clinicmart.plans.loading.nightly import run_pay_catch_up
from clinicmart.sources.schemas import SCHEMAS
from clinicmart.sources.store import Store
from clinicmart.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_spec,
    at,
    to_multiset,
    codes,
    crash_on_publish,
    day,
    create_df,
    write_tables,
)

STORED_PAY = [
    {"time_entry_id": 1, "pay_date": at("2025-06-22 23:59:59")},
    {"time_entry_id": 2, "pay_date": at("2025-06-23")},
    {"time_entry_id": 3},
]


def make_staged_pay_row(entry_id, pay_date, batch="2025-10-01"):
    return {
        "destination": "pay_summary",
        "batch_date": day(batch),
        "time_entry_id": entry_id,
        "pay_date": pay_date,
    }


def entries(df):
    return sorted(row.time_entry_id for row in df.collect())


def test_empty_batch_clears_reload_window(spark, tmp_path):
    assert entries(
        jobs.pay_rolling_reload(spark, write_tables(tmp_path, pay_summary=STORED_PAY))
    ) == [1, 3]


def test_staged_rows_before_window_are_duplicated_unless_window_only(spark, tmp_path):
    staging = [
        make_staged_pay_row(1, "2025-06-22 23:59:59"),
        make_staged_pay_row(4, "2025-09-30"),
    ]
    source = write_tables(tmp_path, pay_summary=STORED_PAY, hr_staging=staging)
    assert entries(jobs.pay_rolling_reload(spark, source)) == [1, 1, 3, 4]
    assert entries(jobs.pay_rolling_reload(spark, source, window_only=True)) == [
        1,
        3,
        4,
    ]
    assert entries(
        jobs.pay_rolling_reload(spark, source, window_only=True, window_days=5)
    ) == [1, 2, 3, 4]


def test_unparseable_rows_are_quarantined_once_with_raw_values(spark, tmp_path):
    source = write_tables(tmp_path, hr_staging=[make_staged_pay_row(5, "31/07/2025")])
    output = tmp_path / "out"
    with crash_on_publish("pay_summary"):
        jobs.pay_rolling_reload(spark, source, output=output)
    assert entries(jobs.pay_rolling_reload(spark, source, output=output)) == []
    quarantined = Store(spark, output).table("pay_summary_quarantine").read().collect()
    assert [row.pay_date for row in quarantined] == ["31/07/2025"]


def test_later_reloads_do_not_rewrite_history_before_window(spark, tmp_path):
    source = write_tables(tmp_path, pay_summary=STORED_PAY)
    output = tmp_path / "out"
    table = Store(spark, output).table("pay_summary")
    jobs.pay_rolling_reload(spark, source, output=output)
    history_part = table.parts()[0]
    jobs.pay_rolling_reload(spark, source, as_of=day("2025-10-02"), output=output)
    assert table.parts()[0] == history_part

    wide_window_df = jobs.pay_rolling_reload(
        spark, source, as_of=day("2025-10-03"), window_days=200, output=output
    )
    assert entries(wide_window_df) == [3]


def test_full_refresh_rejects_out_of_order_batch(spark, awkward_tables, tmp_path):
    jobs.employee_full_refresh(spark, awkward_tables, output=tmp_path)
    with pytest.raises(ValueError, match="would undo"):
        jobs.employee_full_refresh(
            spark, awkward_tables, as_of=day("2025-09-30"), output=tmp_path
        )


def test_failed_refresh_preserves_previous_table(spark, awkward_tables, tmp_path):
    previous_df = jobs.employee_full_refresh(
        spark, awkward_tables, as_of=day("2025-09-30"), output=tmp_path
    )
    with crash_on_publish("employees"):
        jobs.employee_full_refresh(spark, awkward_tables, output=tmp_path)
    assert (
        Store(spark, tmp_path).table("employees").read().inputFiles()
        == previous_df.inputFiles()
    )


def test_missing_staging_column_fails_before_any_write(spark, awkward_tables, tmp_path):
    tables = {name: Warehouse(spark, awkward_tables).table(name) for name in SCHEMAS}
    tables["hr_staging"] = tables["hr_staging"].drop("gender")
    with pytest.raises(ValueError, match="gender"):
        jobs.load_staged_tables(spark, tables, output=tmp_path)
    assert not list(tmp_path.iterdir())


def test_restarted_load_resumes_without_reloading_completed_tables(
    spark, awkward_tables, tmp_path
):
    pay_table = Store(spark, tmp_path).table("pay_summary")
    with crash_on_publish("employees"):
        jobs.load_staged_tables(spark, awkward_tables, output=tmp_path)
    assert pay_table.change_count() == 1
    report = jobs.load_staged_tables(spark, awkward_tables, output=tmp_path)
    assert_matches_spec(report, awkward_tables, "load_staged_tables")
    assert pay_table.change_count() == 1


def test_catch_up_resumes_after_last_loaded_batch(spark, awkward_tables, tmp_path):
    warehouse = Warehouse(spark, awkward_tables)
    store = Store(spark, tmp_path)
    assert run_pay_catch_up(warehouse, store, max_batches=1) == [
        day("2025-09-30"),
        day("2025-10-01"),
    ]
    assert run_pay_catch_up(warehouse, store) == []
    totals = jobs.pay_reload_catch_up(spark, awkward_tables, output=tmp_path)
    assert_matches_spec(totals, awkward_tables, "pay_reload_catch_up")
    assert store.table("pay_summary").tags() == [
        "2025-09-29",
        "2025-09-30",
        "2025-10-01",
    ]


def test_leaver_feed_runs_only_after_successful_load(spark, awkward_tables, tmp_path):
    with crash_on_publish("employees"):
        jobs.workforce_nightly_run(spark, awkward_tables, output=tmp_path)
    assert not Store(spark, tmp_path).table("leaver_ledger").exists()
    ledger = jobs.workforce_nightly_run(spark, awkward_tables, output=tmp_path)
    assert_matches_spec(ledger, awkward_tables, "workforce_nightly_run")


def test_catch_up_fails_instead_of_skipping_out_of_order_batch(spark, tmp_path):
    staging = [
        make_staged_pay_row(1, "2025-06-22", batch="2025-09-30"),
        make_staged_pay_row(2, "2025-09-30"),
    ]
    source = write_tables(tmp_path, hr_staging=staging)
    output = tmp_path / "out"
    jobs.pay_rolling_reload(spark, source, output=output)
    with pytest.raises(ValueError, match="2025-09-30 would undo"):
        jobs.pay_reload_catch_up(spark, source, output=output)


def test_onboarding_requires_only_target_table_and_control_entry(
    spark, tmp_path, caplog
):
    staged_rows = [
        {
            "employee_id": 1,
            "hire_date": "2025-01-02 03:04:05",
            "birth_date": "not one of its columns",
        },
        {"employee_id": 2},
        {"employee_id": 3, "hire_date": "soon"},
    ]
    source = write_tables(
        tmp_path,
        hr_staging=[
            {"destination": "applicants", "batch_date": day("2025-10-01"), **row}
            for row in staged_rows
        ],
        lookup_codes=codes(
            load_control=["visitors", "../applicants", "Applicants ", "APPLICANTS"]
        ),
    )
    create_df(spark, "hire_date timestamp_ntz, employee_id int", []).write.parquet(
        f"{source}/applicants.parquet"
    )

    assert to_multiset(jobs.onboard_staged_table(spark, source)) == to_multiset(
        [
            ("applicants", "hire_date", 1, "timestamp_ntz", 2, 1, 1),
            ("applicants", "employee_id", 2, "int", 2, 0, 1),
        ]
    )
    assert "'visitors'" in caplog.text and "'../applicants'" in caplog.text
    assert to_multiset(
        jobs.staging_validation(spark, source, all_listed=True)
    ) == to_multiset(
        [
            (
                "applicants",
                day("2025-10-01"),
                "hire_date",
                3,
                1,
                1,
                "soon",
                day("2025-01-02"),
                day("2025-01-02"),
            )
        ]
    )
    routes = jobs.stream_staging_ingest(spark, source, all_listed=True).select(
        "route", "row_count"
    )
    assert dict(routes.collect()) == {"accepted": 2, "unreadable": 1}

    core_tables = {
        name: Warehouse(spark, source).table(name)
        for name in ("hr_staging", "employees", "pay_summary")
    }
    assert (
        jobs.staging_validation(spark, source).isEmpty()
        and jobs.staging_validation(spark, core_tables).isEmpty()
    )
    routes = jobs.stream_staging_ingest(spark, core_tables).select("route", "row_count")
    assert dict(routes.collect()) == {"unknown_destination": 3}


def test_each_target_loads_from_dedicated_staging_table(spark, tmp_path, caplog):
    control_source = write_tables(
        tmp_path, lookup_codes=codes(load_control=["badges", "emptied", "unstaged"])
    )
    tables = {
        "lookup_codes": Warehouse(spark, control_source).table("lookup_codes"),
        "badges": create_df(spark, "issued date, id bigint", [(None, 9)]),
        "stage_badges": create_df(
            spark,
            "ID int, issued string",
            [(1, "2025-01-02T03:04:05"), (2, None), (3, "soon")],
        ),
        **dict.fromkeys(["emptied", "unstaged"], create_df(spark, "id int", [(1,)])),
        "stage_emptied": create_df(spark, "id int", []),
    }
    assert to_multiset(
        jobs.load_own_staging_tables(spark, tables, output=tmp_path / "out")
    ) == to_multiset(
        [
            ("badges", "issued", "date", "full", 2, 1, 1),
            ("badges", "id", "bigint", "full", 2, 0, 1),
            ("emptied", "id", "int", "full", 0, 0, 0),
            ("unstaged", "id", "int", "skipped", 1, 0, 0),
        ]
    )
    assert "stage_unstaged" in caplog.text

    tables |= {
        name: tables[name].selectExpr("*", "'red' AS colour")
        for name in ("badges", "stage_badges")
    }
    profile = jobs.load_own_staging_tables(
        spark, tables, as_of=day("2025-10-02"), output=tmp_path / "out"
    )
    assert ("badges", "colour", "string", "full", 2, 0, 1) in to_multiset(profile)
    rejected_df = Store(spark, tmp_path / "out").table("badges_quarantine").read()
    assert to_multiset(rejected_df) == to_multiset(
        [(3, "soon", None), (3, "soon", "red")]
    )


INVALID_ZONE_OFFSETS = ("+14:01", "+01:60", " Z", "z", "+0100", "  +01:00", " UTC")
TIMESTAMP_OFFSET_CASES = {
    "2025-06-01 10:00:00 +01:00": "2025-06-01 09:00",
    "2025-06-01T10:00:00.1234567-05:30": "2025-06-01 15:30:00.123456",
    "2025-06-01 10:00:00.5 -14:00": "2025-06-02 00:00:00.500",
    "2025-06-01 10:00:00-00:00": "2025-06-01 10:00",
    # DST in London: the first two map to the same local time, and the third does not exist.
    "2025-10-26 00:30:00Z": "2025-10-26 00:30",
    "2025-10-26 01:30:00Z": "2025-10-26 01:30",
    "2025-03-30 01:30:00": "2025-03-30 01:30",
    "2025-06-01": "2025-06-01",
    **dict.fromkeys(f"2025-06-01 10:00:00{zone}" for zone in INVALID_ZONE_OFFSETS),
    **dict.fromkeys(["", "2025-06-01Z", "2025-06-01 +01:00", "2025-02-30 10:00:00Z"]),
}


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "Pacific/Kiritimati"])
def test_offsets_parse_only_as_timestamp_ltz_in_any_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    staged_df = create_df(
        session,
        "text string, t string",
        [(text, text) for text in TIMESTAMP_OFFSET_CASES],
    )
    ltz_schema, ntz_schema = (
        StructType.fromDDL(f"text string, t {dtype}")
        for dtype in ("timestamp_ltz", "timestamp_ntz")
    )
    loaded_df = conform_to_schema(
        staged_df.filter(~has_unparseable_date(ltz_schema)), ltz_schema
    )
    expected = {text: at(utc) for text, utc in TIMESTAMP_OFFSET_CASES.items() if utc}
    for df in (loaded_df, conform_to_schema(loaded_df, ltz_schema)):
        assert dict(df.select("text", to_utc_ntz("t")).collect()) == expected
    without_offset = staged_df.filter(~has_unparseable_date(ntz_schema)).collect()
    assert [row.text for row in without_offset] == ["2025-03-30 01:30:00", "2025-06-01"]
