"""Tests for join and ranking operators, covering correctness and skew handling."""

import random

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from clinicmart.operators.hot_keys import HotKeys
from clinicmart.operators.joins import expand_children, lookup_by_foreign_key, skew_join
from clinicmart.operators.products import product_join
from clinicmart.operators.ranking import (
    top_n_per_key,
    preview_latest,
    rank_top_n_per_key,
)
from clinicmart.sources import sizing
from clinicmart.sources.sizing import materialise_for_join
from tests.helpers import (
    to_multiset,
    get_executed_plan,
    create_df,
    create_stress_session,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(any_spark, how):
    left_df = create_df(
        any_spark, "k int, a int", [(1, 1), (1, 1), (2, 2), (3, 3), (None, 4)]
    )
    right_df = create_df(
        any_spark, "k int, b int", [(1, 5), (1, 6), (2, None), (None, 7)]
    )
    assert to_multiset(skew_join(left_df, right_df, ["k"], how)) == to_multiset(
        left_df.join(right_df, "k", how)
    )


def test_null_safe_skew_join_matches_null_keys(spark):
    left_df = create_df(spark, "k int, a int", [(None, 1)])
    right_df = create_df(spark, "k int, b int", [(None, 2)])
    assert to_multiset(
        skew_join(left_df, right_df, ["k"], null_safe=True)
    ) == to_multiset([(None, 1, 2)])


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="different types"):
        skew_join(
            create_df(spark, "k int", [(1,)]),
            create_df(spark, "k bigint", [(1,)]),
            ["k"],
        )


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark):
    session = create_stress_session(spark)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    df = session.range(0, 80_000, numPartitions=8).select(
        skewed_key.alias("k"), xxhash64("id").alias("v")
    )

    def splits_skewed_partitions(join_fn):
        result_df = (
            join_fn(df, df.groupBy("k").count(), ["k"], "left")
            .groupBy("k")
            .max("v", "count")
        )
        result_df.collect()
        return "skew=true" in get_executed_plan(result_df)

    assert splits_skewed_partitions(skew_join)
    assert not splits_skewed_partitions(type(df).join)


def test_expand_children_matches_left_join(any_spark):
    parents_df = create_df(
        any_spark,
        "k int, p string",
        [(0, "hot"), (0, "too"), (1, "one"), (2, "none"), (None, "null")],
    )
    children = [(0, i % 37) for i in range(60)] + [(1, 1), (9, 1)] + [(None, 1)] * 20
    children = create_df(any_spark, "k int, c int", children)
    assert to_multiset(expand_children(parents_df, children, ["k"])) == to_multiset(
        parents_df.join(children, "k", "left")
    )


def test_expand_children_keeps_hot_key_without_children(strained_spark):
    parents_df = create_df(
        strained_spark, "k int, p string", [(0, "none left"), (1, "one left")]
    )
    children_df = create_df(
        strained_spark, "k int, c int", [(key, i) for key in (0, 1) for i in range(30)]
    )
    hot_keys = HotKeys.find(["k"], children_df)
    filtered_df = children_df.filter("k = 1 AND c = 0")
    assert to_multiset(
        expand_children(parents_df, filtered_df, ["k"], hot_keys)
    ) == to_multiset([(0, "none left", None), (1, "one left", 0)])


@pytest.mark.parametrize(
    "join",
    [
        expand_children,
        lambda left_df, right_df, on: product_join([left_df, right_df], on, "left"),
    ],
)
def test_join_distributes_duplicate_rows_across_partitions(spark, join):
    session = create_stress_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = session.range(0, 640, numPartitions=32).select(
        floor(col("id") / 640).alias("k"), lit(7).alias("c")
    )
    joined_df = join(
        create_df(session, "k bigint, p string", [(0, "hot"), (1, "none")]),
        duplicates_df,
        ["k"],
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        [(0, "hot", 7)] * 640 + [(1, "none", None)]
    )
    assert max(to_multiset(row[3:] for row in rows).values()) < 640 / 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_product_join_matches_chained_joins(strained_spark, how):
    row_counts_by_key = {
        0: (4, 9, 7),
        1: (1, 30, 0),
        2: (1, 1, 1),
        3: (2, 0, 0),
        4: (0, 8, 8),
        None: (9, 9, 9),
    }
    rows_by_side = [
        [
            (key, n % 6)
            for key, counts in row_counts_by_key.items()
            for n in range(counts[side])
        ]
        for side in range(3)
    ]
    a_df, b_df, c_df = (
        create_df(strained_spark, f"k int, {name} int", rows)
        for name, rows in zip("abc", rows_by_side)
    )
    assert to_multiset(product_join([a_df, b_df, c_df], ["k"], how)) == to_multiset(
        a_df.join(b_df, "k", how).join(c_df, "k", how)
    )


def test_lookup_by_foreign_key_supports_self_join(spark):
    staff_df = create_df(
        spark,
        "id int, boss int, name string",
        [(1, None, "a"), (2, 1, "b"), (3, 9, "c")],
    )
    result_df = lookup_by_foreign_key(
        staff_df, "boss", staff_df, "id", boss_name="name"
    )
    assert to_multiset(result_df.select("name", "boss_name")) == to_multiset(
        [("a", None), ("b", "a"), ("c", None)]
    )


def test_materialise_for_join_broadcasts_only_within_size_limit(
    strained_spark, monkeypatch
):
    df = strained_spark.range(100)
    assert "BroadcastHashJoin" in get_executed_plan(
        df.join(materialise_for_join(df), "id")
    )
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_executed_plan(df.join(materialise_for_join(df), "id"))


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    df = create_df(
        spark,
        "k int, v string",
        [(1, "a"), (1, "b"), (1, None), (None, "c"), (None, "d")],
    )
    top_df = top_n_per_key(df, ["k"], [desc("v")])
    assert "row_number(), 1, Partial" in get_executed_plan(top_df)
    assert to_multiset(top_df) == to_multiset([(1, "b"), (None, "d")])


@pytest.mark.parametrize("count", [1, 10, 500])
def test_preview_latest_deduplicates_before_limit(spark, count):
    rng = random.Random(count)
    rows = [(row_id, rng.choice([None, *range(30)])) for row_id in range(200)] + [
        (999, 99)
    ] * 300
    expected = sorted(
        set(rows), key=lambda row: (row[1] is None, -(row[1] or 0), row[0])
    )[:count]
    preview_df = preview_latest(
        create_df(spark, "id int, t int", rows), count, "id", "t", [], "position"
    )
    assert to_multiset(preview_df) == to_multiset(
        (position, *row) for position, row in enumerate(expected, 1)
    )


def test_rank_top_n_per_key_returns_exact_top_rows_with_skewed_keys(spark):
    df = spark.range(3000).withColumn("k", when(col("id") % 100 > 0, 1))
    ranked_df = rank_top_n_per_key(df, ["k"], [desc("id")], 5, "rank", 3000)
    expected = (
        (max_id - step * i, i + 1)
        for max_id, step in ((2999, 1), (2900, 100))
        for i in range(5)
    )
    assert to_multiset(ranked_df.select("id", "rank")) == to_multiset(expected)
