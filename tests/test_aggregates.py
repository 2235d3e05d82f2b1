"""Tests for the aggregation and row update operators."""

import math
import random

import pytest
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from clinicmart.operators.aggregates import (
    distinct_folded,
    exact_percentiles,
    pivot_average,
    string_agg,
)
from clinicmart.operators.conform import conform_to_schema, has_unparseable_date
from clinicmart.operators.updates import delete_where, merge_rows, update_from
from clinicmart.operators.variants import rank_variants
from tests.helpers import to_multiset, day, create_df


def test_pivoted_averages_are_truncated(spark):
    df = create_df(
        spark,
        "k int, kind string, v int",
        [(1, "a", 62), (1, "A ", 63), (1, "a", None), (2, "z", 9)],
    )
    assert to_multiset(
        pivot_average(df, ["k"], "kind", {"first": "a"}, "v")
    ) == to_multiset([(1, 62), (2, None)])


def test_distinct_folded_keeps_min_original_value_per_column(spark):
    df = create_df(
        spark,
        "a string, b string, n int",
        [("x", "Y", 1), ("X ", "y", 1), ("x", None, 1), ("x", "y", 2)],
    )
    assert to_multiset(distinct_folded(df)) == to_multiset(
        [("X ", "Y", 1), ("x", None, 1), ("x", "y", 2)]
    )


def test_string_agg_orders_values_and_keeps_duplicates(spark):
    df = create_df(
        spark,
        "k int, t int, s string",
        [(1, 2, "a"), (1, 1, "c"), (1, 1, "b"), (1, 1, "b"), (1, 1, None)],
    )
    assert to_multiset(string_agg(df, ["k"], "s", ["t"], ">", "n")) == to_multiset(
        [(1, "b>b>c>a", 4)]
    )


def test_exact_percentiles(any_spark):
    rng = random.Random(4)
    rows = [
        (rng.choice([None, 0, rng.randrange(20)]), rng.randrange(60), rng.randint(1, 3))
        for _ in range(200)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        values = sorted(
            value for k, value, weight in rows if k == key for _ in range(weight)
        )
        expected.append(
            (
                key,
                *(
                    values[math.ceil(len(values) * percentile / 100) - 1]
                    for percentile in (50, 90)
                ),
            )
        )
    df = create_df(any_spark, "k int, v int, w int", [*rows, (0, None, 99)])
    assert to_multiset(
        exact_percentiles(df, ["k"], "v", "w", median=50, p90=90)
    ) == to_multiset(expected)


def test_rank_variants_breaks_frequency_ties_by_recency(spark):
    rows = [
        ("h", "old", day("2024-01-01")),
        ("H", "recent", day("2025-01-01")),
        ("h", "any", None),
    ]
    ranked_df = rank_variants(
        create_df(spark, "k string, code string, d date", rows), "k", ["code"], "d"
    )
    assert to_multiset(ranked_df.select("code", "variant_rank")) == to_multiset(
        [("recent", 1), ("old", 2), ("any", 3)]
    )


def test_delete_keeps_rows_where_predicate_is_null(spark):
    assert to_multiset(
        delete_where(create_df(spark, "v int", [(1,), (2,), (None,)]), col("v") > 1)
    ) == to_multiset([(1,), (None,)])


def test_update_overwrites_with_null_and_never_inserts(spark):
    target_df = create_df(
        spark, "k int, v int", [(1, 10), (1, 10), (2, 20), (None, 30)]
    )
    source_df = create_df(
        spark,
        "k int, v int, n int",
        [(1, 11, 1), (1, None, 2), (3, 33, 1), (None, 44, 1)],
    )
    updated_df = update_from(target_df, source_df, ["k"], ["v"], prefer=[desc("n")])
    assert to_multiset(updated_df) == to_multiset(
        [(1, None), (1, None), (2, 20), (None, 30)]
    )


def test_merge_upserts_and_reports_action_per_row(spark):
    target_df = create_df(
        spark,
        "k int, v int, name string, extra int",
        [(1, 1, "a", 0), (2, None, "b", 0), (3, 3, "c", 0)],
    )
    source_df = create_df(
        spark,
        "k int, v int, name string",
        [(1, None, "x"), (2, None, "y"), (4, 4, "z")],
    )
    assert to_multiset(
        merge_rows(target_df, source_df, ["k"], ["v"], "action")
    ) == to_multiset(
        [
            (1, None, "a", 0, "updated"),
            (2, None, "b", 0, "unchanged"),
            (3, 3, "c", 0, "unchanged"),
            (4, 4, "z", None, "inserted"),
        ]
    )


def test_staged_columns_are_matched_by_name_and_cast(spark):
    schema = StructType.fromDDL("id bigint, `Start. Date` date")
    staged_df = create_df(
        spark,
        "extra int, `start. date` string, ID int",
        [(0, "2025-01-02T09:00:00", 1), (0, "", 2)],
    )
    conformed_df = conform_to_schema(
        staged_df.filter(~has_unparseable_date(schema)), schema
    )
    assert conformed_df.schema == schema
    assert to_multiset(conformed_df) == to_multiset([(1, day("2025-01-02"))])
    with pytest.raises(ValueError, match="lacks the target's columns id"):
        conform_to_schema(staged_df.drop("ID"), schema)
