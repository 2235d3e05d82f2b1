"""Large tables are prefiltered by join key before any shuffle."""

from itertools import product

import pytest

from clinicmart.operators import bloom
from clinicmart.operators.joins import anti_join, prefilter_by_keys
from clinicmart.sources import sizing
from tests.helpers import to_multiset, create_df, count_shuffled_rows


@pytest.fixture
def table(spark):
    return spark.range(10_000).selectExpr("id", "id % 5000 AS key")


@pytest.fixture
def keys(spark):
    return create_df(spark, "key bigint", [(7,), (7,), (None,), (-1,)])


def test_prefilter_with_broadcast_keys_avoids_shuffle(keys, table, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 4_000)
    (filtered_df,) = prefilter_by_keys(keys, table)
    assert to_multiset(filtered_df) == to_multiset([(7, 7), (5007, 7)])
    assert count_shuffled_rows(filtered_df) == 0


def test_prefilter_is_noop_for_small_table_or_oversized_key_set(
    keys, table, monkeypatch
):
    assert prefilter_by_keys(keys, table)[0] is table
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 1)
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 1)
    assert prefilter_by_keys(keys, table)[0] is table


def test_prefilter_avoids_shuffle_when_keys_exceed_broadcast_limit(
    spark, table, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 1)
    (filtered_df,) = prefilter_by_keys(spark.range(1000).toDF("key"), table)
    retained_keys = [row.key for row in filtered_df.collect()]
    assert (
        sum(key < 1000 for key in retained_keys) == 2000 and len(retained_keys) < 2100
    )
    assert count_shuffled_rows(filtered_df) == 0


def test_anti_join_shuffles_only_matches_and_few_false_positives(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 1)
    unmatched_df = anti_join(
        strained_spark.range(100_000), strained_spark.range(0, 100_000, 20), ["id"]
    )
    assert [row.id for row in sorted(unmatched_df.collect())] == [
        number for number in range(100_000) if number % 20
    ]
    assert 2 * 5000 <= count_shuffled_rows(unmatched_df) < 2 * 5000 + 0.01 * 95_000


@pytest.mark.parametrize(
    "limit, filter_bytes", [(3_000, 2**20), (1, 2**20), (1, 24), (1, 1)]
)
def test_anti_join_is_exact_with_normal_saturated_or_no_bloom_filter(
    spark, monkeypatch, limit, filter_bytes
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    key_pairs = list(product([None, *range(30)], [None, "", *"abcdefgh"]))
    left_df = create_df(
        spark,
        "v int, k int, t string",
        [(value, *pair) for pair in key_pairs for value in (0, 0, 1)],
    )
    right_df = create_df(spark, "k int, t string", key_pairs[::7] * 2)
    expected_df = left_df.join(right_df, ["k", "t"], "left_anti").select(
        *left_df.columns
    )
    assert to_multiset(anti_join(left_df, right_df, ["k", "t"])) == to_multiset(
        expected_df
    )
