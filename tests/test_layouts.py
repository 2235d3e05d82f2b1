"""Month-partitioned and bucketed tables give the same results with less I/O and shuffling."""

import re

import pytest
from pyspark.sql.functions import col, greatest, lit

from clinicmart import jobs
from clinicmart.operators.hot_keys import HOT_KEY_SETTING
from clinicmart.operators.joins import expand_children, skew_join
from clinicmart.plans.loading.activity import load_incremental
from clinicmart.sources import store
from clinicmart.sources.layouts import save_with_layout
from clinicmart.sources.monthly import MonthlyTable
from clinicmart.sources.warehouse import Overlay, Warehouse
from tests.helpers import (
    assert_matches_spec,
    at,
    to_multiset,
    codes,
    crash_on_publish,
    day,
    get_executed_plan,
    sum_plan_metric,
    capture_plans,
    count_shuffled_rows,
    write_tables,
)


@pytest.fixture
def session(spark):
    """Return a session with untruncated plan metadata and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def arranged_folder(spark, awkward_tables, tmp_path_factory):
    output = tmp_path_factory.mktemp("arranged")
    jobs.arrange_warehouse(
        spark, awkward_tables, database="laid_out", buckets=3, output=output
    )
    return output / "arranged" / "000001"


@pytest.fixture
def arranged(arranged_folder):
    return "catalog:laid_out"


def get_partition_filter_dates(plans, table):
    """Return the sorted partition filter dates for each scan of the table."""
    scans = [
        line
        for line in "".join(plans).splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]
    return [
        sorted(
            re.findall(
                r"\d{4}-\d\d-\d\d", re.search(r"PartitionFilters: \[.*?\]", scan)[0]
            )
        )
        for scan in scans
    ]


@pytest.mark.parametrize(
    "name, table, scans",
    [
        ("scan_same_day_activity", "patient_activity", [["2025-04-01"]]),
        ("worked_vs_absence", "pay_summary", [["2025-01-01", "2026-01-01"]]),
        (
            "previous_quarter_requests",
            "internal_requests",
            [["2025-07-01", "2025-10-01"]],
        ),
        ("medication_episodes", "patient_activity", [["2024-04-01", "2025-04-01"]] * 2),
        # Finding first contacts requires a scan of the full history.
        (
            "health_activity_return",
            "patient_activity",
            [[]] + [["2024-04-01", "2025-04-01"]] * 2,
        ),
    ],
)
def test_reports_prune_partitions_outside_period(
    session, awkward_tables, arranged_folder, name, table, scans
):
    result, plans = capture_plans(lambda: getattr(jobs, name)(session, arranged_folder))
    assert sorted(get_partition_filter_dates(plans, table)) == scans
    assert_matches_spec(result, awkward_tables, name)


def test_mid_month_date_range_includes_boundary_rows(session, tmp_path):
    timestamps = [
        "2025-01-31",
        "2025-02-09 23:59",
        "2025-02-10",
        "2025-03-01 23:59",
        "2025-03-02",
        "2025-04-01",
    ]
    source = write_tables(
        tmp_path,
        pay_summary=[{}, *({"pay_date": at(timestamp)} for timestamp in timestamps)],
    )
    pay_df = Warehouse(session, source).table("pay_summary")
    save_with_layout(
        pay_df.coalesce(1), "pay_summary", "pay_summary", f"{tmp_path}/by_month", 1
    )
    for layout, expected_files in ((source, 1), ("catalog:default", 2)):
        df = Warehouse(session, layout).between(
            "pay_summary", day("2025-02-10"), day("2025-03-01")
        )
        assert sorted(row.pay_date for row in df.collect()) == list(
            map(at, timestamps[2:4])
        )
        assert (df.columns, sum_plan_metric(df, "numFiles")) == (
            pay_df.columns,
            expected_files,
        )
    session.sql("DROP TABLE pay_summary")


@pytest.mark.parametrize(
    "name, table",
    [
        ("repair_activity", "patient_activity"),
        ("standardise_site_codes", "patient_activity"),
        ("merge_source_extracts", "patient_activity"),
        ("pay_reload_catch_up", "pay_summary"),
    ],
)
def test_rewrites_preserve_monthly_partitioning(
    spark, awkward_tables, arranged, tmp_path, name, table
):
    assert_matches_spec(
        getattr(jobs, name)(spark, arranged, output=tmp_path), awkward_tables, name
    )
    rewritten = Warehouse(spark, Overlay(arranged, tmp_path))
    assert (
        rewritten.as_stored(table).dtypes
        == Warehouse(spark, awkward_tables).as_stored(table).dtypes
    )
    month_by_file = {
        path: re.search("month_start=([^/]*)", path)[1]
        for path in rewritten.table(table).inputFiles()
    }
    latest_month = max(month for month in month_by_file.values() if month[0].isdigit())
    recent_df = rewritten.between(table, day(latest_month))
    assert recent_df.collect()
    assert (
        sum_plan_metric(recent_df, "numFiles")
        == list(month_by_file.values()).count(latest_month)
        < len(month_by_file)
    )


def test_bucketed_booking_history_join_avoids_shuffle(
    session, awkward_tables, arranged
):
    outcomes = jobs.booking_outcomes(session, arranged)
    assert_matches_spec(outcomes, awkward_tables, "booking_outcomes")
    assert count_shuffled_rows(outcomes) == 0


@pytest.mark.parametrize(
    "name", ["booking_outcomes", "same_day_cancellations", "staff_roster_as_of"]
)
def test_jobs_on_bucketed_tables_with_hot_keys(
    strained_spark, awkward_tables, arranged, name
):
    assert_matches_spec(
        getattr(jobs, name)(strained_spark, arranged), awkward_tables, name
    )


@pytest.fixture(scope="module")
def skewed_buckets(spark, tmp_path_factory):
    """Create bucketed tables of 1,000 bookings and their history: one row per even ID, plus 500 for booking 0."""
    folder = tmp_path_factory.mktemp("buckets")
    history = spark.range(-500, 500).select(
        greatest(col("id") * 2, lit(0)).alias("booking_id"), "id"
    )
    save_with_layout(
        spark.range(1000).toDF("booking_id"),
        "bookings",
        "skewed_bookings",
        f"{folder}/bookings",
        3,
    )
    save_with_layout(
        history, "booking_history", "skewed_history", f"{folder}/history", 3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "children"])
def test_bucketed_join_shuffles_only_hot_key_rows(session, skewed_buckets, how):
    session.conf.set(HOT_KEY_SETTING, "20")
    bookings = session.table("skewed_bookings")
    history = session.table("skewed_history")
    join_keys = ["booking_id"]
    if how == "children":
        joined, plans = capture_plans(
            lambda: expand_children(bookings, history, join_keys)
        )
        assert to_multiset(joined) == to_multiset(
            bookings.join(history, join_keys, "left")
        )
    else:
        joined, plans = capture_plans(
            lambda: skew_join(history, bookings, join_keys, how)
        )
        assert to_multiset(joined) == to_multiset(
            history.join(bookings, join_keys, how)
        )
    assert 500 < count_shuffled_rows(joined) < 540
    assert "Not(EqualNullSafe(booking_id,0))" in get_executed_plan(joined)
    assert "Bucketed: true" in plans[0]


def activity(unique_id, date, loaded_at, **extra_fields):
    return {
        "unique_id": unique_id,
        "activity_date": date and day(date),
        "loaded_at": at(loaded_at),
        **extra_fields,
    }


INCOMING_ACTIVITY = [
    activity("a", "2025-03-31", "2025-04-01", hospital="Hub", site_code="old"),
    activity(
        "b", "2025-04-01", "2025-08-31 23:59:59.999999", hospital="Hub", site_code="new"
    ),
    *[activity("late", "2025-04-30", "2025-09-01")] * 2,
    activity("undated", None, "2025-10-01"),
]


def test_maintenance_is_idempotent_and_writes_only_changed_partitions(spark, tmp_path):
    patches = codes(site_patch=[{"label": "hub", "mapped": "new"}])
    source = write_tables(
        tmp_path, patient_activity=INCOMING_ACTIVITY, lookup_codes=patches
    )
    output = tmp_path / "out"
    with crash_on_publish("patient_activity", afterwards=True):
        jobs.maintain_activity_months(spark, source, output=output)
    table = MonthlyTable(spark, f"{output}/patient_activity", "activity_date")
    with crash_on_publish("patient_activity"):
        jobs.maintain_activity_months(spark, source, output=output)
    assert table.read().count() == 2

    march = day("2025-03-01")
    april = day("2025-04-01")
    for _ in range(2):
        report = jobs.maintain_activity_months(spark, source, output=output).collect()
        assert len(report) == 10 and all(
            row.files_changed == (row.rows_changed > 0) for row in report
        )
        changed = [
            (row.run_no, row.month_start, row.rows_changed)
            for row in report
            if row.files_changed
        ]
        assert to_multiset(changed) == to_multiset(
            [(1, march, 1), (1, april, 1), (2, april, 1), (3, None, 1), (4, march, 1)]
        )
        assert table.change_count() == 4
    assert table.months()[april][0] == table.months(table.tags()[0])[april][0]
    # One folder was superseded by the repair; the other was orphaned by the second crash.
    assert sorted(
        day(folder.rpartition("=")[2]) for folder in table.unused_folders()
    ) == [march, april]

    partitions_before = table.months()
    jobs.repair_activity(spark, Overlay(source, output), output=output)
    assert table.months() == partitions_before


def test_maintenance_limits_input_scans_and_builds_report_in_one_pass(
    session, tmp_path
):
    patches = codes(site_patch=[{"label": "hub", "mapped": "new"}])
    source = write_tables(
        tmp_path, patient_activity=INCOMING_ACTIVITY, lookup_codes=patches
    )
    report, plans = capture_plans(
        lambda: jobs.maintain_activity_months(session, source)
    )
    assert len(get_partition_filter_dates(plans, "patient_activity")) == 2
    assert len(get_partition_filter_dates(plans, "source_activity")) == 1
    assert_matches_spec(report, source, "maintain_activity_months")
    # Four rows were loaded, and the repair rewrote one of them.
    assert sum_plan_metric(report, "numOutputRows", "Scan parquet") == 5


def test_counted_and_diffed_changes_match_with_edge_cases_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "PARTS_PER_MERGE", 2)
    rows = [
        *[activity("undated", None, "2025-01-01", hospital="Hub")] * 2,
        *(
            activity(loaded_at, "2025-01-05", loaded_at)
            for loaded_at in ("2025-01-05", "2025-09-05", "2025-10-05")
        ),
        activity("undated", None, "2025-09-02"),
        activity(None, "2025-02-05", "2025-09-03", hospital="Hub"),
        {"unique_id": "never loaded"},
    ]
    patches = codes(site_patch=[{"label": "hub", "mapped": "new"}])
    source = write_tables(tmp_path, patient_activity=rows, lookup_codes=patches)
    january = day("2025-01-01")
    february = day("2025-02-01")
    expected = [
        (1, None, 1, 1),
        (1, january, 1, 1),
        (2, None, 1, 0),
        (2, january, 2, 1),
        (2, february, 1, 1),
    ]
    expected += [(3, None, 1, 0), (3, january, 3, 1), (3, february, 1, 0)]
    expected += [(4, None, 1, 1), (4, january, 3, 0), (4, february, 1, 1)]
    for _ in range(2):
        report = jobs.maintain_activity_months(spark, source, output=tmp_path / "out")
        assert to_multiset(report) == to_multiset(
            (*row[:3], None, row[3], row[3] > 0) for row in expected
        )


def test_repair_after_external_update_is_diffed_against_last_load(spark, tmp_path):
    patches = codes(site_patch=[{"label": "hub", "mapped": "new"}])
    source = write_tables(
        tmp_path, patient_activity=INCOMING_ACTIVITY, lookup_codes=patches
    )
    output = tmp_path / "out"
    table = MonthlyTable(spark, f"{output}/patient_activity", "activity_date")
    load_incremental(Warehouse(spark, source).table("patient_activity"), table)
    table.update(lambda df: df.withColumn("gp_code", lit("other")), ["gp_code"])
    report = jobs.maintain_activity_months(
        spark, source, cutoffs=(), output=output
    ).filter("run_no = 2")
    assert dict(report.select("month_start", "rows_changed").collect()) == {
        day("2025-03-01"): 1,
        day("2025-04-01"): 2,
        None: 1,
    }


def test_incremental_load_deduplicates_rows_and_compacts_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "PARTS_PER_MERGE", 2)
    rows = [activity("0", "2025-01-05", f"2025-01-1{batch}") for batch in range(2)]
    rows += [
        activity(f"new {batch}", "2025-02-05", f"2025-01-1{batch}")
        for batch in range(3)
    ]
    incoming_df = Warehouse(spark, write_tables(tmp_path, patient_activity=rows)).table(
        "patient_activity"
    )
    table = MonthlyTable(spark, f"{tmp_path}/out", "activity_date")
    for batch in range(3):
        load_incremental(incoming_df, table, at(f"2025-01-1{batch} 06:00"))
    assert sorted(row.unique_id for row in table.read().collect()) == [
        "0",
        "new 0",
        "new 1",
        "new 2",
    ]
    assert [
        [part.merges for part in parts] for _, parts in sorted(table.months().items())
    ] == [[0], [1, 0]]
