"""Tests for the visibility of loaded and merged tables to other readers."""

import pytest

from clinicmart import jobs
from clinicmart.plans.identity.merging import RETIRED_KEYS_TABLE
from clinicmart.plans.loading.catalog import MAINTAINED_TABLES
from clinicmart.sources.monthly import MonthlyTable
from clinicmart.sources.store import PublishedTable, Store
from clinicmart.sources.warehouse import Overlay, Warehouse
from tests.helpers import (
    assert_matches_spec,
    at,
    to_multiset,
    codes,
    crash_on_publish,
    day,
    create_df,
    capture_plans,
    write_tables,
)


@pytest.mark.parametrize("by_month", [False, True])
def test_catalog_table_reflects_each_write_and_survives_failed_write(
    spark, tmp_path, by_month
):
    def open_table():
        path = f"{tmp_path}/a b"
        return (
            MonthlyTable(spark, path, "d") if by_month else PublishedTable(spark, path)
        )

    def make_df(*dates):
        return create_df(
            spark,
            "`row id` int, d date",
            [(1, date_str and day(date_str)) for date_str in dates],
        )

    def read_from_catalog():
        catalog_df = spark.newSession().sql(f"SELECT * FROM followed_{by_month}")
        assert catalog_df.dtypes == make_df().dtypes
        return to_multiset(catalog_df)

    open_table().replace(make_df()).expose(f"followed_{by_month}")
    assert not read_from_catalog()
    open_table().append(make_df("2025-01-01", None)).append(
        make_df("2025-01-01", "2025-02-02")
    )
    with pytest.raises(Exception, match="disk full"):
        open_table().replace(
            make_df(None).selectExpr("int(raise_error('disk full')) AS `row id`", "d")
        )
    assert read_from_catalog() == to_multiset(
        make_df("2025-01-01", None, "2025-01-01", "2025-02-02")
    )
    open_table().replace(make_df("2025-03-03"))
    assert read_from_catalog() == to_multiset(make_df("2025-03-03"))


def test_published_tables_reflect_subsequent_jobs(spark, awkward_tables, tmp_path):
    single_night_options = {"as_of": day("2025-09-30"), "nights": 1}
    jobs.publish_warehouse_tables(
        spark, awkward_tables, database="kept", output=tmp_path, **single_night_options
    )
    pay_df = jobs.pay_rolling_reload(
        spark.newSession(), awkward_tables, output=tmp_path
    )
    assert len(Store(spark, tmp_path).table("pay_summary").parts()) == 3
    assert to_multiset(
        spark.newSession().sql("SELECT * FROM kept.pay_summary")
    ) == to_multiset(pay_df)


def test_each_nightly_load_scans_records_twice_and_diffs_only_changed_data(
    spark, awkward_tables
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    report_df, plans = capture_plans(
        lambda: jobs.publish_warehouse_tables(session, awkward_tables)
    )
    assert "".join(plans).count("/employee_records.parquet") == 2 * 2
    assert plans[-1].count("FileScan parquet [unique_id") == 2
    assert_matches_spec(report_df, awkward_tables, "publish_warehouse_tables")


def test_noop_nightly_loads_preserve_counts_of_null_and_duplicate_rows(spark, tmp_path):
    leaver_rows = [
        {
            "record_type": "status",
            "status_name": "Terminated",
            "effective_start": at("2025-10-07"),
        },
        {"record_type": "assignment", "is_primary": True},
        *[{"record_type": "manager"}] * 2,
    ]
    records = [
        {"employee_id": key, "effective_start": at("2020-01-01"), **row}
        for key in (1, None)
        for row in leaver_rows
    ]
    source = write_tables(
        tmp_path,
        employees=[{"employee_id": 1}],
        employee_records=records,
        patient_activity=[{}, {}, *[{"unique_id": "a", "hospital": "Hub"}] * 3],
        lookup_codes=codes(site_patch=[{"label": "hub", "mapped": "new"}]),
    )

    def publish_and_get_counts():
        report_df = jobs.publish_warehouse_tables(
            spark, source, nights=3, database="quiet", output=tmp_path / "out"
        )
        rows = sorted(report_df.collect())
        return {
            name: [row[3:] for row in rows if row.table_name == name]
            for name in MAINTAINED_TABLES
        }

    unchanged_counts = {"employees": [(1, 0, 0)] * 3, "pay_summary": [(0, 0, 0)] * 3}
    assert publish_and_get_counts() == {
        **unchanged_counts,
        "patient_activity": [(5, 0, 0), (5, 0, 0), (5, 3, 3)],
        "leaver_ledger": [(0, 0, 0), (1, 1, 0), (1, 0, 0)],
    }
    assert publish_and_get_counts() == {
        **unchanged_counts,
        "patient_activity": [(5, 0, 0)] * 3,
        "leaver_ledger": [(1, 0, 0)] * 3,
    }


def patient(key, forename, surname, *identifiers):
    identifier_structs = [
        dict(zip(("id_type", "id_value", "merged"), identifier))
        for identifier in identifiers
    ]
    attributes = {"forename": forename, "surname": surname, "created_by": f"by {key}"}
    return {"patient_key": key, **attributes, "identifiers": identifier_structs}


def test_patient_merge_is_atomic_across_tables_and_idempotent(spark, tmp_path):
    # All patient data is synthetic.
    patients = [
        patient(1, "Ann", "Old", (-9, "N1", False)),
        patient(
            2, "Anne ", " ", (-9, "n1 ", True), (-1905, "7", None), (None, "8", True)
        ),
        patient(3, "DUMMYFORENAME", None, (-1905, "7", False), (-9, " ", True)),
        patient(4, "DummyForename", None),
    ]
    source = write_tables(
        tmp_path,
        patients=patients,
        referrals=[
            {"referral_id": index, "patient_key": key}
            for index, key in enumerate([1, 3, 9, None])
        ],
        bookings=[{"booking_id": 1, "patient_key": 2}],
        internal_requests=[{"request_id": 1, "patient_key": 3}],
    )
    output = tmp_path / "out"
    overlay = Overlay(source, output)

    def collect_tables(warehouse):
        table_names = ("patients", "referrals", "bookings", "internal_requests")
        return [sorted(warehouse.as_stored(name).collect()) for name in table_names]

    with crash_on_publish(RETIRED_KEYS_TABLE, afterwards=True):
        jobs.merge_patient_records(spark, overlay, output=output)
    pre_merge_reader = Warehouse(spark, overlay)
    original_tables = collect_tables(Warehouse(spark, source))
    assert collect_tables(Warehouse(spark, overlay)) == original_tables

    report_df = jobs.merge_patient_records(spark, overlay, output=output)
    assert to_multiset(report_df) == to_multiset(
        [(1, "Anne ", "Old", 2, 1, 2, 1, 1), (4, "DummyForename", None, 0, 0, 0, 0, 0)]
    )
    merged_tables = collect_tables(Warehouse(spark, overlay))
    assert merged_tables[0][0] == (
        1,
        "Anne ",
        "Old",
        "by 1",
        [(-1905, "7", None), (-9, "N1", True)],
    )
    assert [row.patient_key for row in merged_tables[1]] == [1, 1, 9, None]
    assert collect_tables(pre_merge_reader) == original_tables

    jobs.merge_patient_records(spark, overlay, output=output)
    assert collect_tables(Warehouse(spark, overlay)) == merged_tables
    assert to_multiset(
        Store(spark, output).table(RETIRED_KEYS_TABLE).read()
    ) == to_multiset([(2, 1), (3, 1)])
