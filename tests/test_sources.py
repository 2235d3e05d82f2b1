"""Tests for warehouse reads and safe table publishing."""

import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from clinicmart import jobs
from clinicmart.sources import sizing, store
from clinicmart.sources.exports import CSV
from clinicmart.sources.schemas import SCHEMAS
from clinicmart.sources.scratch import SHARED_FOLDER_SETTING, new_scratch_path
from clinicmart.sources.store import Store
from clinicmart.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_spec,
    to_multiset,
    codes,
    day,
    get_executed_plan,
    create_df,
    write_tables,
)


@pytest.fixture
def table(spark, tmp_path):
    return Store(spark, tmp_path).table("numbers")


def test_overwriting_table_from_itself_does_not_affect_existing_readers(spark, table):
    original_df = table.replace(spark.range(3)).read()
    table.replace(original_df.filter("id > 0"))
    assert (original_df.count(), table.read().count()) == (3, 2)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    failing_df = spark.range(8).selectExpr(
        "if(id < 7, id, raise_error('disk full')) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, "second")
    assert to_multiset(table.read()) == to_multiset(spark.range(3))
    assert not table.has("second")


def test_tagged_append_is_idempotent(spark, table):
    for tag in ("a/b-1", "1", "*", "a/b-1"):
        table.append(spark.range(1), tag)
    assert table.tags() == ["a/b-1", "1", "*"]
    assert (
        table.read().count(),
        table.read("1").count(),
        table.appended_by("1").count(),
    ) == (3, 2, 1)


def test_append_resolves_columns_by_name(spark, table):
    table.append(create_df(spark, "a bigint, b string", [(1, "x")])).append(
        create_df(spark, "b string, a int", [("y", 2)])
    )
    assert to_multiset(table.read()) == to_multiset([(1, "x"), (2, "y")])
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        table.append(create_df(spark, "a int", [(3,)]))


def test_superseded_folders_are_reported_but_not_deleted(spark, table):
    original_folders = table.replace(spark.range(1)).folders()
    assert table.replace(spark.range(2)).unused_folders() == original_folders
    assert Path(original_folders[0]).exists()


def test_reading_unpublished_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "007",
        "a,b",
        '"',
        '""',
        'a\\"b',
        "a\\",
        "x\ny",
        "x\r\ny",
        "#",
        "null",
        "\\N",
        "é✔",
    ]
    rows = [(text, None, day("2025-01-02"), text) for text in texts]
    input_df = create_df(spark, "a string, n int, d date, z string", rows)
    assert to_multiset(
        Store(spark, tmp_path).table("export", CSV).replace(input_df).read()
    ) == to_multiset(rows)


def test_cluster_session_requires_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(cluster_session, "x")
    cluster_session.conf[SHARED_FOLDER_SETTING] = "hdfs:///shared/"
    assert new_scratch_path(cluster_session, "x").startswith(
        "hdfs:///shared/clinicmart/x-"
    )


def test_local_session_defaults_to_temp_directory():
    local_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert new_scratch_path(local_session, "x").startswith(tempfile.gettempdir())


def test_large_lookup_table_uses_shuffle_join_and_matches_spec(
    strained_spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10)
    result_df = jobs.return_contact_coding(strained_spark, awkward_tables)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_matches_spec(result_df, awkward_tables, "return_contact_coding")


def test_long_settings_list_is_not_truncated(spark, tmp_path):
    source = write_tables(
        tmp_path, lookup_codes=codes(care_rule=map(str, range(10_001)))[::-1]
    )
    assert [
        row.label for row in Warehouse(spark, source).codes.settings("care_rule")
    ] == list(map(str, range(10_001)))


def test_compaction_preserves_rows_and_history(spark, table, monkeypatch):
    monkeypatch.setattr(store, "PARTS_PER_MERGE", 2)
    for i in range(6):
        table.append(spark.range(i, i + 1, numPartitions=1), str(i))
    assert [part.merges for part in table.parts()] == [2, 0, 0]
    assert to_multiset(table.read()) == to_multiset(spark.range(6))
    assert to_multiset(table.appended_by("2")) == to_multiset([(2,)])


def test_warehouse_supports_dataframe_and_catalog_sources(spark, awkward_tables):
    tables = {name: Warehouse(spark, awkward_tables).table(name) for name in SCHEMAS}
    for name, df in tables.items():
        df.createOrReplaceGlobalTempView(name)
    for source in (tables, "catalog:global_temp"):
        assert Warehouse(spark, source).has_table("employees") and not Warehouse(
            spark, source
        ).has_table("other")
        assert_matches_spec(
            jobs.invoice_cost_centres(spark, source),
            awkward_tables,
            "invoice_cost_centres",
        )


def test_date_partitions_are_pruned(spark, awkward_tables, tmp_path):
    activity_df = Warehouse(spark, awkward_tables).table("patient_activity")
    activity_df.write.partitionBy("activity_date").parquet(
        f"{tmp_path}/patient_activity.parquet"
    )
    result_df = jobs.scan_same_day_activity(spark, tmp_path)
    assert "PartitionFilters: []" not in get_executed_plan(result_df)
    assert_matches_spec(result_df, awkward_tables, "scan_same_day_activity")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = get_executed_plan(jobs.medication_links(session, sample_tables))
    scans = [line for line in plan.splitlines() if "patient_activity.parquet" in line]
    assert scans
    assert all(
        "GreaterThanOrEqual(activity_date,2024-04-01)" in scan
        and "test_results" not in scan
        for scan in scans
    )
