"""Test that streaming jobs match batch results regardless of arrival order or crashes."""

import os
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, least, lit

from clinicmart import jobs
from clinicmart.sources import sizing, store
from clinicmart.sources.store import Store
from clinicmart.streaming.dated_table import DatedTable
from clinicmart.streaming.keyed_table import KeyedTable
from clinicmart.streaming.repeats import deduplicate_stream
from clinicmart.streaming.runner import MAX_BATCH_BYTES_KEY
from clinicmart.streaming.static_side import StaticLookup
from tests.helpers import (
    assert_matches_spec,
    to_multiset,
    crash_on_publish,
    day,
    get_executed_plan,
    create_df,
    count_shuffled_rows,
    write_rows,
    write_tables,
)

# Maps each job to its input table and the last table it publishes.
STREAMS = {
    "stream_booking_status": ("booking_history", "booking_status"),
    "stream_cancellation_alerts": ("booking_history", "weekly_cancellations"),
    "stream_daily_site_activity": ("patient_activity", "daily_site_activity"),
    "stream_scan_treatment_pairs": ("patient_activity", "scan_treatment_pairs"),
    "stream_age_repairs": ("source_activity", "age_repairs"),
    "stream_request_queue": ("internal_requests", "request_queue"),
    "stream_leaver_notices": ("employee_records", "leaver_notices"),
    "stream_staging_ingest": ("hr_staging", "staging_quarantine"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_processes_rows_exactly_once_despite_crashes_and_late_files(
    spark, awkward_tables, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10)
    source_table, target_table = STREAMS[name]
    rows = pq.read_table(awkward_tables / f"{source_table}.parquet").to_pylist()
    landing = tmp_path / "landing"

    def run_job():
        return getattr(jobs, name)(
            spark, awkward_tables, landing=landing, output=tmp_path / "out"
        )

    write_rows(landing / "first.parquet", source_table, rows[1::2])
    with crash_on_publish(target_table, afterwards=True):
        run_job()
    write_rows(landing / "years-late.parquet", source_table, rows[::2])
    os.utime(landing / "years-late.parquet", (1e9, 1e9))
    with crash_on_publish(target_table):
        run_job()
    assert_matches_spec(run_job(), awkward_tables, name)
    assert Store(spark, tmp_path / "out").table(target_table).tags() == [
        "batch-0",
        "batch-1",
    ]


def test_backfill_resumes_after_crash_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    with crash_on_publish("request_queue", afterwards=True):
        jobs.stream_request_queue(spark, awkward_tables, output=tmp_path)
    for _ in range(2):
        queue_df = jobs.stream_request_queue(spark, awkward_tables, output=tmp_path)
        assert_matches_spec(queue_df, awkward_tables, "stream_request_queue")


def test_newer_extract_retracts_backfilled_correction(spark, tmp_path):
    def make_extract(extract_id, age):
        return [{"extract_id": extract_id, "unique_id": "U", "age_at_activity": age}]

    def run_age_repairs(landing):
        repairs_df = jobs.stream_age_repairs(
            spark, source, landing=landing, output=tmp_path / "out"
        )
        return [row.new_age for row in repairs_df.collect()]

    existing_rows = [{"unique_id": "U", "age_at_activity": 30}]
    source = write_tables(
        tmp_path, patient_activity=existing_rows, source_activity=make_extract(2, 31)
    )
    landing = tmp_path / "new"
    assert run_age_repairs(None) == [31]
    write_rows(landing / "older.parquet", "source_activity", make_extract(1, 30))
    assert run_age_repairs(landing) == [31]
    write_rows(landing / "newer.parquet", "source_activity", make_extract(3, 30))
    assert run_age_repairs(landing) == []


def test_streams_partitioned_table_in_place_in_bounded_batches(
    spark, awkward_tables, tmp_path
):
    session = spark.newSession()
    landing = tmp_path / "landing"
    session.read.parquet(f"{awkward_tables}/hr_staging.parquet").write.partitionBy(
        "batch_date"
    ).parquet(str(landing))
    session.conf.set(MAX_BATCH_BYTES_KEY, "1")
    routed_df = jobs.stream_staging_ingest(
        session, awkward_tables, landing=landing, output=tmp_path / "out"
    )
    assert_matches_spec(routed_df, awkward_tables, "stream_staging_ingest")
    assert (
        Store(session, tmp_path / "out").table("staging_quarantine").change_count() == 3
    )


def test_deduplicates_within_and_across_batches_and_after_restart(
    spark, empty_tables, tmp_path
):
    session = spark.newSession()
    landing = tmp_path / "landing"
    session.conf.set(MAX_BATCH_BYTES_KEY, "1")

    def ingest_and_count_activities(*ids_per_file):
        for ids in ids_per_file:
            rows = [{"unique_id": unique_id, "hospital": "North"} for unique_id in ids]
            write_rows(landing / f"{ids}.parquet", "patient_activity", rows)
        summary_df = jobs.stream_daily_site_activity(
            session, empty_tables, landing=landing, output=tmp_path / "out"
        )
        return [row.activities for row in summary_df.collect()]

    assert ingest_and_count_activities("aaab", "abcc") == [3]
    assert ingest_and_count_activities("cdda") == [4]
    assert (
        Store(session, tmp_path / "out").table("daily_site_activity").change_count()
        == 3
    )


def test_deduplicates_within_partitions_before_shuffle(spark):
    deduplicated_df = deduplicate_stream(
        spark.range(0, 9000, 1, 3).select(least("id", lit(2)).alias("key")), "key"
    )
    assert sorted(deduplicated_df.collect()) == [(0,), (1,), (2,)]
    assert count_shuffled_rows(deduplicated_df) == 5


def test_stream_preserves_session_config(spark, empty_tables):
    original_conf = spark.conf.getAll
    jobs.stream_leaver_notices(spark, empty_tables)
    assert spark.conf.getAll == original_conf


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    keyed_table = KeyedTable(Store(spark, tmp_path).table("t"), ["k"], max_folders=2)
    batches = [
        [(1, "a"), (2, "b")],
        [(1, None), (3, "c")],
        [(2, "B")],
        [(1, "again"), (3, None)],
    ]
    for batch_id, changes in enumerate(batches):
        keyed_table.upsert(
            create_df(spark, "k int, v string", changes),
            str(batch_id),
            delete=isnull("v"),
        )
    assert to_multiset(keyed_table.read()) == to_multiset([(1, "again"), (2, "B")])
    assert len(keyed_table.table.parts()) == 2


def test_state_is_committed_when_joining_empty_table(spark, tmp_path):
    extracts = [{"extract_id": i, "unique_id": str(i)} for i in range(50)]
    assert (
        jobs.stream_age_repairs(
            spark, write_tables(tmp_path, source_activity=extracts)
        ).collect()
        == []
    )


def make_booking_history_rows(*history_ids):
    return [{"history_id": history_id, "booking_id": 1} for history_id in history_ids]


@pytest.fixture
def count_entries(spark, tmp_path):
    def run_job(landing=None):
        return (
            jobs.stream_booking_status(
                spark, tmp_path, landing=landing, output=tmp_path / "out"
            )
            .first()
            .entries
        )

    write_rows(tmp_path / "lookup_codes.parquet", "lookup_codes", [])
    return run_job


@pytest.mark.parametrize("files", [1, 5])
def test_rewritten_source_allows_inserts_but_rejects_deletes(
    count_entries, tmp_path, files
):
    def rewrite_source(*history_ids):
        for file_index in range(files):
            path = tmp_path / "booking_history.parquet" / f"{file_index}.parquet"
            write_rows(
                path,
                "booking_history",
                make_booking_history_rows(*history_ids[file_index::files]),
            )

    rewrite_source(1)
    assert count_entries() == 1
    rewrite_source(2, 1)
    assert count_entries() == 2
    rewrite_source(1, 2)
    assert count_entries() == 2
    rewrite_source(2, 3)
    with pytest.raises(ValueError, match="changed or removed"):
        count_entries()
    write_rows(
        tmp_path / "landing" / "copy.parquet",
        "booking_history",
        make_booking_history_rows(2, 3),
    )
    with pytest.raises(ValueError, match="already taken"):
        count_entries(tmp_path / "landing")


def test_new_source_files_are_ingested_without_row_comparison(count_entries, tmp_path):
    table_path = tmp_path / "booking_history.parquet"
    write_rows(
        table_path / "first.parquet", "booking_history", make_booking_history_rows(1)
    )
    assert count_entries() == 1
    write_rows(
        table_path / "years-late.parquet",
        "booking_history",
        make_booking_history_rows(2),
    )
    os.utime(table_path / "years-late.parquet", (1e9, 1e9))
    with patch(
        "pyspark.sql.classic.dataframe.DataFrame.exceptAll", side_effect=AssertionError
    ):
        assert count_entries(landing=table_path) == count_entries() == 2

    write_rows(
        tmp_path / "new" / "0.parquet", "booking_history", make_booking_history_rows(9)
    )
    assert count_entries(tmp_path / "new") == 3
    with pytest.raises(ValueError, match="moved on"):
        count_entries()


def test_micro_batch_join_does_not_shuffle_large_static_table(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10)
    with StaticLookup(
        strained_spark.range(50_000).withColumn("twice", col("id") * 2), "id"
    ) as lookup:
        joined_df = lookup.join(
            create_df(strained_spark, "id bigint", [(1,), (1,), (7,), (-1,), (None,)])
        )
        assert to_multiset(joined_df) == to_multiset([(1, 2), (1, 2), (7, 14)])
        assert 0 < count_shuffled_rows(joined_df) < 20


def test_dated_table_reads_only_months_containing_requested_dates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "PARTS_PER_MERGE", 2)
    table = DatedTable(spark, str(tmp_path), "d")
    for batch in (
        ["2025-01-05", "2025-03-01"],
        ["2025-01-06", "2025-02-01"],
        ["2025-03-01", "2025-02-02"],
        [],
    ):
        table.append(
            create_df(spark, "d date", [(day(date_str),) for date_str in batch])
        )
    filtered_df = table.read_days([day("2025-01-05"), day("2025-03-01")])
    assert sorted(str(row.d) for row in filtered_df.collect()) == [
        "2025-01-05",
        "2025-03-01",
        "2025-03-01",
    ]
    assert not [path for path in filtered_df.inputFiles() if "2025-02" in path]
    assert "PushedFilters: [In(d" in get_executed_plan(filtered_df)
    assert table.read().count() == 6 and table.read_days([]).isEmpty()
