"""Tests for event matching operators, checked against brute-force pairwise matching."""

import random
from datetime import timedelta

from pyspark.sql.functions import col, count, lit, nullif, spark_partition_id

from clinicmart.operators.events import (
    events_by_day,
    join_later_events,
    nearest_event,
    next_event,
    previous_event,
    join_same_day_events,
    with_day_context,
)
from clinicmart.operators.hot_keys import HotKeys
from clinicmart.plans.activity.same_day import scan_same_day_activity
from tests.helpers import (
    to_multiset,
    day,
    get_executed_plan,
    create_df,
    count_shuffled_rows,
)


def test_same_day_join_picks_lowest_other_event_id_per_role(any_spark):
    rng = random.Random(5)
    keys = [None] * 20 + [0] * 40 + list(range(40))
    rows = [
        (n, rng.choice(keys), rng.random() < 0.6, rng.choice("abx")) for n in range(200)
    ]
    events_df = create_df(
        any_spark, "id int, k int, anchor boolean, kind string", rows + rows[:60]
    )
    roles = {role: col("kind") == role for role in "ab"}
    result_df = join_same_day_events(
        events_df, col("anchor"), ["k"], "id", roles, ["id", "k"], []
    )

    def find_matching_id(anchor_id, key, role):
        candidate_ids = [
            n
            for n, k, _, kind in rows
            if key is not None and (k, kind) == (key, role) and n != anchor_id
        ]
        return min(candidate_ids, default=None)

    expected = [
        (n, find_matching_id(n, k, "a"), find_matching_id(n, k, "b"))
        for n, k, is_anchor, _ in rows
        if is_anchor
    ]
    assert to_multiset(result_df.select("id", "a.id", "b.id")) == to_multiset(expected)


def test_scan_same_day_activity_uses_one_file_scan_and_one_exchange(
    spark, sample_tables
):
    plan = get_executed_plan(scan_same_day_activity(spark, sample_tables))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_join_later_events_matches_non_equi_left_join(any_spark):
    rng = random.Random(7)
    keys = [None, 0, 0, 0, 0, *range(12)]
    days = [None, *range(8)]
    left_df = create_df(
        any_spark,
        "k int, d int",
        [(rng.choice([99, *keys]), rng.choice(days)) for _ in range(70)],
    )
    events = [
        (rng.choice(keys), rng.choice(days), rng.choice([None, "a"])) for _ in range(60)
    ]
    events = create_df(any_spark, "k int, later int, status string", events)
    expected_df = left_df.join(
        events.distinct(), (left_df.k == events.k) & (events.later > left_df.d), "left"
    ).drop(events.k)
    assert to_multiset(
        join_later_events(left_df, events, ["k"], "d", "later")
    ) == to_multiset(expected_df)


def test_join_later_events_splits_hot_key_across_partitions(spark):
    left_df, events_df = (
        spark.range(3000).select(lit(1).alias("k"), col("id").alias(name))
        for name in ("d", "later")
    )
    joined_df = join_later_events(left_df, events_df, ["k"], "d", "later")
    rows_per_partition = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 3000 * 2999 // 2 + 1
    assert max(rows_per_partition) < 0.5 * sum(rows_per_partition)


def test_join_later_events_limits_shuffle_when_few_pairs_match(spark):
    """A cross join on this key would produce ten billion pairs, of which only six match."""
    left_df = spark.range(99_996, 200_000).select(
        lit(1).alias("k"), col("id").alias("d")
    )
    events_df = spark.range(100_000).select(lit(1).alias("k"), col("id").alias("later"))
    counts_df = join_later_events(left_df, events_df, ["k"], "d", "later").agg(
        count("later"), count("*")
    )
    assert counts_df.collect() == [(6, 6 + 100_001)]
    assert count_shuffled_rows(counts_df) < 5 * 200_000


def test_with_day_context_matches_join_to_daily_aggregates(any_spark):
    rng = random.Random(8)
    dates = [None, *(day("2025-01-01") + timedelta(offset) for offset in range(9))]
    rows = [
        (rng.choice([None, 0, 0, *range(20)]), rng.choice(dates), n, rng.random() < 0.5)
        for n in range(120)
    ]
    events_df = create_df(any_spark, "k int, d date, id int, wanted boolean", rows)
    candidate_exprs = {"best": nullif(col("id") % 4, lit(0))}
    context_exprs = {
        "before": previous_event("best", ["k"], "d"),
        "near": nearest_event("best", ["k"], "d", 1),
    }
    result_df = with_day_context(
        events_df,
        col("wanted"),
        HotKeys.find(["k"], events_df),
        "d",
        candidate_exprs,
        context_exprs,
    )
    daily_df = events_by_day(events_df, ["k"], "d", **candidate_exprs).withColumns(
        context_exprs
    )
    assert to_multiset(result_df) == to_multiset(
        events_df.filter("wanted").join(daily_df, ["k", "d"], "left")
    )


def test_previous_next_and_nearest_event(spark):
    rng = random.Random(6)
    dates = [None, *(day("2025-01-01") + timedelta(offset) for offset in range(25))]
    rows = [
        (rng.choice([None, *range(8)]), rng.choice(dates), rng.choice([None, None, n]))
        for n in range(160)
    ]
    daily_df = events_by_day(
        create_df(spark, "k int, d date, id int", rows), ["k"], "d", choice=col("id")
    )
    result_df = daily_df.select(
        "k",
        "d",
        previous_event("choice", ["k"], "d")["event"],
        next_event("choice", ["k"], "d")["event"],
        nearest_event("choice", ["k"], "d", max_days_back=2),
    )

    def find_nearest_id(key, date, predicate):
        offsets = [
            ((d - date).days, n) for k, d, n in rows if k == key and d and n is not None
        ]
        return min(
            ((abs(offset), n) for offset, n in offsets if predicate(offset)),
            default=(0, None),
        )[1]

    predicates = (
        lambda offset: offset < 0,
        lambda offset: offset > 0,
        lambda offset: offset >= -2,
    )
    key_dates = {(key, date) for key, date, _ in rows if key is not None and date}
    assert to_multiset(result_df) == to_multiset(
        (
            key,
            date,
            *(find_nearest_id(key, date, predicate) for predicate in predicates),
        )
        for key, date in key_dates
    )
