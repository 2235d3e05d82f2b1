"""Test that window calculations return the same result whether or not hot keys are split into blocks."""

import random
from dataclasses import replace
from itertools import groupby

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from clinicmart.operators.sequences import Sequences
from tests.helpers import to_multiset, get_executed_plan, create_df

_RNG = random.Random(7)
ROWS = [
    (_RNG.choice([0, 0, None, _RNG.randrange(40)]), t, _RNG.choice([None, 1, 1, 2, -3]))
    for t in range(240)
]
ROWS_BY_KEY = {key: [row for row in ROWS if row[0] == key] for key, _, _ in ROWS}


def create_sequences(session):
    return Sequences.of(create_df(session, "k int, t int, v int", ROWS), ["k"], ["t"])


def test_window_calculations_match_sequential_reference(any_spark):
    expected = []
    for rows in ROWS_BY_KEY.values():
        padded = [None, *(value for _, _, value in rows), None]
        for row_number, row in enumerate(rows, 1):
            preceding = [value for value in padded[:row_number] if value is not None]
            lag_and_lead = padded[row_number - 1], padded[row_number + 1]
            expected.append(
                (
                    *row,
                    row_number,
                    sum(preceding),
                    max(preceding, default=None),
                    *lag_and_lead,
                )
            )

    sequences = (
        create_sequences(any_spark)
        .number_rows("n")
        .sum_before(total="v")
        .max_before(peak="v")
    )
    assert to_multiset(
        sequences.previous(before="v").following(after="v").to_frame()
    ) == to_multiset(expected)


def test_runs_continue_across_blocks(any_spark):
    expected = [
        (key, run_number, value, len(list(run)))
        for key, rows in ROWS_BY_KEY.items()
        for run_number, (value, run) in enumerate(
            groupby(value for _, _, value in rows), 1
        )
    ]
    assert to_multiset(
        create_sequences(any_spark).collapse_equal("v", "run", count("*")).to_frame()
    ) == to_multiset(expected)


def test_window_partitions_contain_less_than_half_of_hot_key_rows(strained_spark):
    sequences = create_sequences(strained_spark)
    blocks_df = sequences.rows.drop("t", "v")
    max_block_size = max(
        row["count"] for row in blocks_df.groupBy(*blocks_df.columns).count().collect()
    )
    assert max_block_size < len(ROWS_BY_KEY[0]) / 2


def test_duplicate_rows_are_split_into_blocks_and_numbered_consecutively(
    strained_spark,
):
    time_col = when(col("id") % 100 == 0, col("id")).otherwise(350)
    df = strained_spark.range(0, 800, numPartitions=16).select(
        lit(0).alias("k"), time_col.alias("t")
    )
    sequences = Sequences.of(df, ["k"], ["t"])
    assert max(to_multiset(sequences.rows.drop("t")).values()) < 800 / 2

    times = sorted(row.t for row in df.collect())
    padded = [None, *times, None]
    expected = (
        (0, t, n + 1, sum(times[:n]), sum(times[n + 1 :])) for n, t in enumerate(times)
    )
    numbered = replace(sequences.number_rows("n"), order=["n"])
    assert to_multiset(
        numbered.sum_before(earlier="t").sum_after(later="t").to_frame()
    ) == to_multiset(expected)
    assert to_multiset(
        sequences.previous(before="t").to_frame().drop("k")
    ) == to_multiset(zip(times, padded))
    assert to_multiset(
        sequences.following(after="t").to_frame().drop("k")
    ) == to_multiset(zip(times, padded[2:]))


def test_uses_single_shuffle_without_hot_keys(spark):
    runs = (
        create_sequences(spark)
        .collapse_equal("v", "run", F.min("t").alias("since"))
        .following(until="since")
    )
    assert get_executed_plan(runs.to_frame()).count("Exchange") == 1
