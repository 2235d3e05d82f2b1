"""Tests for interval operators, checked against brute-force pairwise implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from clinicmart.operators.intervals import (
    count_covering_intervals,
    count_spans_by_day,
    interval_join,
    sum_over_intervals,
    merge_intervals,
)
from clinicmart.sources import sizing
from tests.helpers import at, to_multiset, day, create_df, sum_plan_metric

_RNG = random.Random(3)


def _key():
    return _RNG.choice([0, 0, _RNG.randrange(6)])


def _random_timestamp():
    return (
        None
        if _RNG.random() < 0.05
        else at("2025-03-01") + timedelta(hours=12 * _RNG.randrange(50))
    )


INTERVALS = [
    (interval_id, _key(), _random_timestamp(), _random_timestamp())
    for interval_id in range(80)
]
POINTS = [(_key(), _random_timestamp(), _RNG.choice([None, 1, 5])) for _ in range(150)]


def holds(interval, point):
    (_, key, start, end), (point_key, timestamp, _) = interval, point
    return (
        key == point_key
        and None not in (start, end, timestamp)
        and start <= timestamp <= end
    )


def create_input_dfs(session):
    return (
        create_df(
            session, "id int, k int, start timestamp_ntz, end timestamp_ntz", INTERVALS
        ),
        create_df(session, "k int, at timestamp_ntz, v int", POINTS),
    )


def test_sum_over_intervals(any_spark):
    intervals_df, points_df = create_input_dfs(any_spark)
    totals_df = sum_over_intervals(
        intervals_df, points_df, ["k"], "id", "at", "start", "end", total=col("v")
    )
    assert to_multiset(totals_df) == to_multiset(
        (*i, sum(p[2] or 0 for p in POINTS if holds(i, p))) for i in INTERVALS
    )


def test_count_covering_intervals(any_spark):
    intervals_df, points_df = create_input_dfs(any_spark)
    counts_df = count_covering_intervals(
        points_df, intervals_df, ["k"], "at", "start", "end", "n"
    )
    assert to_multiset(counts_df) == to_multiset(
        (*p, sum(holds(i, p) for i in INTERVALS)) for p in POINTS
    )


def test_left_interval_join_keeps_unmatched_points_once(spark):
    intervals_df, points_df = create_input_dfs(spark)
    joined_df = interval_join(
        points_df, intervals_df, ["k"], "at", "start", "end", "left"
    )
    expected = [
        (*p, match)
        for p in POINTS
        for match in [i[0] for i in INTERVALS if holds(i, p)] or [None]
    ]
    assert to_multiset(joined_df.select("k", "at", "v", "id")) == to_multiset(expected)


def test_merge_intervals_combines_touching_and_nested_intervals(any_spark):
    intervals = [
        (1, 20),
        *((start, start + 1) for start in range(2, 18, 2)),
        (20, 22),
        (23, 24),
        (23, 24),
    ]
    rows = [
        (interval_id, 0, *interval) for interval_id, interval in enumerate(intervals)
    ] + [(99, 1, 21, 23)]
    merged_df = merge_intervals(
        create_df(any_spark, "id int, k int, a int, z int", rows),
        ["k"],
        "id",
        "a",
        "z",
        "n",
    )
    assert to_multiset(merged_df) == to_multiset(
        [(0, 1, 22, 10), (0, 23, 24, 2), (1, 21, 23, 1)]
    )


def test_count_spans_by_day(spark):
    base_date = day("2025-01-01")
    spans = [(None, 0, 2), (None, 2, 3), (None, 9, 9), (1, 5, 4), (1, 0, 0)]
    spans_df = create_df(
        spark,
        "k int, a date, z date",
        [
            (k, base_date + timedelta(start), base_date + timedelta(end))
            for k, start, end in spans
        ],
    )
    expected = Counter(
        (base_date + timedelta(offset), k)
        for k, start, end in spans
        for offset in range(start, end + 1)
    )
    counts_df = count_spans_by_day(spans_df, ["k"], "day", n=(col("a"), col("z")))
    assert to_multiset(counts_df) == to_multiset(
        (*key, count) for key, count in expected.items()
    )


@pytest.mark.parametrize("limit", [10, sizing.MAX_BROADCAST_BYTES])
def test_interval_join_matches_range_join_for_short_and_long_intervals(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", limit)
    rng = random.Random(4)
    hour_offsets = [
        rng.choice([-1, 1]) * rng.randrange(2**bits)
        for bits in range(1, 24)
        for _ in range(3)
    ]
    timestamps = [at("1970-01-01") + timedelta(hours=offset) for offset in hour_offsets]
    intervals = [
        (interval_id, rng.randrange(2), *sorted(rng.sample(timestamps, 2)))
        for interval_id in range(60)
    ]
    intervals += [
        (60, 0, at("0001-01-01"), at("9999-12-31")),
        (61, None, min(timestamps), max(timestamps)),
    ]
    points = [
        (key, timestamp, 1)
        for timestamp in [*timestamps, *timestamps[:5], None]
        for key in (0, 1, None)
    ]
    intervals_df = create_df(
        spark, "id int, k int, start timestamp_ntz, end timestamp_ntz", intervals
    )
    points_df = create_df(spark, "k int, at timestamp_ntz, v int", points)
    join_condition = (points_df.k == intervals_df.k) & col("at").between(
        col("start"), col("end")
    )
    expected_df = points_df.join(intervals_df, join_condition, "left").drop(
        intervals_df.k
    )
    assert to_multiset(
        interval_join(points_df, intervals_df, ["k"], "at", "start", "end", "left")
    ) == to_multiset(expected_df)


def test_interval_join_avoids_row_explosion_for_long_interval(strained_spark):
    intervals_df = create_df(
        strained_spark,
        "k int, start date, end date",
        [(1, day("1950-03-02"), day("2050-03-01"))],
    )
    points_df = create_df(
        strained_spark,
        "k int, at date",
        [(1, day("1950-03-02")), (1, day("2050-03-01"))],
    )
    joined_df = interval_join(points_df, intervals_df, ["k"], "at", "start", "end")
    assert len(joined_df.collect()) == 2
    assert 0 < sum_plan_metric(joined_df, "numOutputRows", "Scan parquet") < 30


def test_interval_join_splits_hot_bin_across_partitions(spark):
    single_day_cols = [
        lit(1).alias("k"),
        *(lit(day("2025-03-01")).alias(name) for name in ("start", "end")),
    ]
    intervals_df = spark.range(1500).select("id", *single_day_cols)
    points_df = intervals_df.select("k", col("start").alias("at"), col("id").alias("v"))
    joined_df = interval_join(points_df, intervals_df, ["k"], "at", "start", "end")
    rows_per_partition = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 1500**2 and max(rows_per_partition) < 0.6 * sum(
        rows_per_partition
    )
