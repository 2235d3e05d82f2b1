"""Repair jobs publish complete tables, leave their input unmodified and are idempotent."""

import pytest

from clinicmart import jobs
from clinicmart.operators import bloom
from clinicmart.sources.store import PublishedTable
from clinicmart.sources.warehouse import Overlay, Warehouse
from tests.helpers import to_multiset, codes, day, sum_plan_metric, write_tables

REWRITTEN_TABLES_BY_JOB = {
    "repair_activity": ["patient_activity"],
    "standardise_site_codes": ["patient_activity"],
    "merge_source_extracts": ["patient_activity"],
    "purge_void_bookings": ["bookings", "booking_history"],
}


@pytest.mark.parametrize("name", REWRITTEN_TABLES_BY_JOB)
def test_repair_is_idempotent(spark, awkward_tables, tmp_path, name):
    input_files = {path: path.read_bytes() for path in awkward_tables.iterdir()}
    overlay = Overlay(awkward_tables, tmp_path)

    def snapshot_tables():
        tables = [
            Warehouse(spark, overlay).table(table)
            for table in REWRITTEN_TABLES_BY_JOB[name]
        ]
        return [table.dtypes for table in tables], [
            sorted(map(repr, table.collect())) for table in tables
        ]

    schemas, original_rows = snapshot_tables()
    getattr(jobs, name)(spark, overlay, output=tmp_path)
    _, repaired_rows = snapshot_tables()
    getattr(jobs, name)(spark, overlay, output=tmp_path)
    assert repaired_rows != original_rows
    assert snapshot_tables() == (schemas, repaired_rows)
    assert input_files == {path: path.read_bytes() for path in awkward_tables.iterdir()}


def test_reports_read_repaired_tables_through_overlay(spark, awkward_tables, tmp_path):
    overlay = Overlay(awkward_tables, tmp_path)
    jobs.standardise_site_codes(spark, overlay, output=tmp_path)
    jobs.merge_source_extracts(spark, overlay, output=tmp_path)
    assert jobs.minority_site_variants(spark, overlay).isEmpty()
    assert jobs.age_dob_drift(spark, overlay).isEmpty()


def test_merge_shuffles_full_rows_only_if_changed_or_duplicated(
    spark, tmp_path, monkeypatch
):
    rows = [
        {"unique_id": str(number), "age_at_activity": 30}
        for number in [*range(2000), *range(10)]
    ]
    extracts = [
        {
            "extract_id": number,
            "unique_id": str(number),
            "age_at_activity": 31 if number < 20 else 30,
        }
        for number in range(1000)
    ]
    source = write_tables(tmp_path, patient_activity=rows, source_activity=extracts)
    shuffled_row_counts = []
    write_part = PublishedTable.write_part

    def count_and_write(table, merged_df):
        assert len(merged_df.collect()) == 2000
        shuffled_row_counts.append(sum_plan_metric(merged_df, "shuffleRecordsWritten"))
        return write_part(table, merged_df)

    monkeypatch.setattr(PublishedTable, "write_part", count_and_write)
    action_counts = (
        jobs.merge_source_extracts(spark, source).groupBy("merge_action").count()
    )
    assert dict(action_counts.collect()) == {"updated": 20, "unchanged": 1980}
    assert 2 * 20 <= sum(shuffled_row_counts) < 100


@pytest.mark.parametrize("filter_bytes", [2**20, 8, 1])
def test_merge_handles_edge_cases_with_normal_saturated_or_no_bloom_filter(
    spark, tmp_path, monkeypatch, filter_bytes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    dob = day("1990-01-01")
    existing = [(None, 1, dob), ("copied", 2, None), ("copied and aged", 3, None)] * 2
    existing += [
        ("same", None, None),
        ("erased", 4, dob),
        ("alone", 5, dob),
        ("", 6, None),
        ("restored", 7, None),
    ]
    incoming = [
        (None, 8, None),
        (None, 9, None),
        ("copied and aged", 10, None),
        ("same", None, None),
        ("erased", 4, None),
    ]
    incoming += [
        ("ALONE", None, None),
        ("", 6, None),
        ("restored", 11, None),
        ("restored", 7, None),
    ]
    columns = ("unique_id", "age_at_activity", "dob")
    source = write_tables(
        tmp_path,
        patient_activity=[
            dict(zip(columns, row), hospital="stored", sex="F") for row in existing
        ],
        source_activity=[
            dict(zip(columns, row), hospital="sent", extract_id=n)
            for n, row in enumerate(incoming)
        ],
    )
    expected = [
        (None, "stored", 1, dob, "unchanged"),
        (None, "sent", 9, None, "inserted"),
        ("copied", "stored", 2, None, "unchanged"),
        ("copied and aged", "stored", 10, None, "updated"),
        ("same", "stored", None, None, "unchanged"),
        ("erased", "stored", 4, None, "updated"),
        ("alone", "stored", 5, dob, "unchanged"),
        ("ALONE", "sent", None, None, "inserted"),
        ("", "stored", 6, None, "unchanged"),
        ("restored", "stored", 7, None, "unchanged"),
    ]
    assert to_multiset(
        jobs.merge_source_extracts(spark, source, output=tmp_path / "out").drop(
            "patient_id"
        )
    ) == to_multiset(expected)
    written_df = Warehouse(spark, Overlay(source, tmp_path / "out")).table(
        "patient_activity"
    )
    assert to_multiset(written_df.select("hospital", "sex")) == {
        ("stored", "F"): 8,
        ("sent", None): 2,
    }


def test_gp_patch_uses_first_match_ignoring_case_and_trailing_spaces(spark, tmp_path):
    patches = [
        {"label": "1op7 ", "mapped": "first"},
        {"label": "1OP7", "mapped": "second"},
        {"label": "1OP8"},
    ]
    rows = [
        {"unique_id": unique_id, "gp_code": "old"}
        for unique_id in ("1OP7", "1OP8", "1OP9")
    ]
    source = write_tables(
        tmp_path, patient_activity=rows, lookup_codes=codes(gp_patch=patches)
    )
    repaired_df = jobs.repair_activity(spark, source).select("unique_id", "gp_code")
    assert dict(repaired_df.collect()) == {"1OP7": "first", "1OP8": None, "1OP9": "old"}
