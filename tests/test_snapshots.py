"""Tests for snapshot write metrics, scoped cleanup, and broadcast decisions based on measured size."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, repeat

from clinicmart import jobs
from clinicmart.sources import sizing
from clinicmart.sources.files import Folder
from clinicmart.sources.scratch import Snapshot, snapshot, snapshot_scope
from clinicmart.sources.sizing import (
    fits_broadcast,
    materialise_for_join,
    snapshot_with_size,
)
from clinicmart.streaming.runner import MAX_BATCH_BYTES_KEY
from tests.helpers import (
    SimulatedCrash,
    get_executed_plan,
    create_df,
    write_rows,
    write_tables,
)


def test_scope_releases_only_its_own_snapshots(spark, scratch):
    outer_df = snapshot(spark.range(1))
    with pytest.raises(SimulatedCrash), snapshot_scope():
        retained_snapshot = Snapshot.take(spark.range(2)).lasting()
        scoped_snapshot = Snapshot.of_steps(
            lambda: snapshot(spark.range(5)).filter("id > 1")
        )
        assert (scoped_snapshot.rows.count(), scratch.held()) == (3, 3)
        raise SimulatedCrash
    assert (outer_df.count(), retained_snapshot.rows.count(), scratch.held()) == (
        1,
        2,
        2,
    )


def test_non_snapshot_folder_is_not_removed(spark, tmp_path):
    Folder(spark, str(tmp_path)).remove_now()
    assert tmp_path.exists()


def test_metrics_are_collected_during_write(spark):
    spark.sparkContext.setJobGroup("counted write", "")
    result = Snapshot.take(spark.range(10), rows=count("*"), largest=F.max("id"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert result.totals == {"rows": 10, "largest": 9}
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup("counted write")) == 1
    )
    assert snapshot_with_size(spark.range(10).limit(0)).totals == {
        "rows": 0,
        "bytes": 0,
    }


def test_scratch_usage_does_not_grow_across_micro_batches(
    spark, scratch, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10)
    session = spark.newSession()
    source = write_tables(tmp_path)
    session.conf.set(MAX_BATCH_BYTES_KEY, "1")
    for request_id in range(4):
        write_rows(
            tmp_path / "landing" / f"{request_id}.parquet",
            "internal_requests",
            [{"request_id": request_id}],
        )
    jobs.stream_request_queue(
        session, source, landing=tmp_path / "landing", output=tmp_path / "out"
    )
    # The lookup table snapshot is reused across all micro-batches.
    assert scratch.after_each_write == [1, 2, 2, 2, 2]


def test_small_file_with_wide_rows_is_not_broadcast(spark, tmp_path):
    spark.range(400).withColumn("text", repeat(lit("x"), 100_000)).write.parquet(
        f"{tmp_path}/wide"
    )
    wide_df = spark.read.parquet(f"{tmp_path}/wide")
    assert sizing.is_small(wide_df) and not fits_broadcast(wide_df)
    assert fits_broadcast(wide_df.select("id"))
    assert "Broadcast" not in get_executed_plan(
        spark.range(10**9).join(materialise_for_join(wide_df), "id")
    )


def test_size_includes_nested_values(spark):
    schema = "a array<struct<t: string>>, m map<string, binary>, `odd.name` string"
    df = create_df(
        spark,
        schema,
        [
            ([{"t": "x" * 1000}, None] * 3, [("k" * 2000, b"v" * 4000)], None),
            (None, None, "é"),
        ],
    )
    assert 9000 < snapshot_with_size(df).totals["bytes"] < 9400
