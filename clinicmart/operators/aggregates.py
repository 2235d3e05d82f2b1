"""Aggregations that have no built-in or skew-resistant equivalent in Spark."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    lit,
    nullifzero,
    repeat,
    sort_array,
    struct,
    transform,
    when,
)

from clinicmart.functions.columns import ColumnOrName, as_column
from clinicmart.functions.text import fold, text_in
from clinicmart.operators.joins import skew_join
from clinicmart.operators.sequences import Sequences


def integer_average(value: ColumnOrName) -> Column:
    """Return the mean of integer values, truncated toward zero, or null if there are none."""
    return call_function("div", F.sum(value), nullifzero(count(value)))


def pivot_average(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    pivot_col: str,
    pivot_values: Mapping[str, str],
    measure_col: str,
) -> DataFrame:
    """Pivot integer averages in a single aggregation. ``pivot_values`` maps output column names to pivot values.

    A key whose rows match none of the pivot values still gets a row.
    """
    averages = [
        integer_average(when(text_in(pivot_col, value), col(measure_col))).alias(name)
        for name, value in pivot_values.items()
    ]
    return df.groupBy(*keys).agg(*averages)


def distinct_folded(df: DataFrame) -> DataFrame:
    """Deduplicate rows ignoring case and trailing spaces, keeping the minimum value of each string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    if not string_cols:
        return df.distinct()
    keys = [fold(name) if name in string_cols else col(name) for name in df.columns]
    return (
        df.groupBy(*keys)
        .agg(*(F.min(name).alias(name) for name in string_cols))
        .select(*df.columns)
    )


def string_agg(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    order_by: Sequence[str],
    separator: str,
    count_col: str,
) -> DataFrame:
    """Concatenate and count each key's non-null strings, sorted by ``order_by`` and then by value.

    Identical strings with the same sort key are pre-aggregated into one row with a count, so each key
    collects only its distinct entries rather than all its rows.
    """
    counts = (
        df.filter(isnotnull(text_col))
        .groupBy(*keys, *order_by, text_col)
        .agg(count("*").alias(count_col))
    )
    collected = counts.groupBy(*keys).agg(
        sort_array(collect_list(struct(*order_by, text_col, count_col))).alias(
            "_steps"
        ),
        F.sum(count_col).alias(count_col),
    )

    def repeat_text(entry: Column) -> Column:
        return concat(
            entry[text_col],
            repeat(concat(lit(separator), entry[text_col]), entry[count_col] - 1),
        )

    return collected.select(
        *keys,
        array_join(transform("_steps", repeat_text), separator).alias(text_col),
        count_col
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    weight: ColumnOrName,
    **percents: int
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the smallest value whose cumulative frequency reaches each percent.

    Each row counts as ``weight`` observations. The computation uses a histogram, so a key's values are never
    collected in memory. Null values are ignored, and null keys form their own groups.
    """
    histogram = (
        df.filter(isnotnull(value))
        .groupBy(*keys, as_column(value).alias("_value"))
        .agg(F.sum(weight).alias("_count"))
    )
    totals = histogram.groupBy(*keys).agg(F.sum("_count").alias("_total"))
    ranked = (
        Sequences.of(histogram, keys, ["_value"]).sum_before(_below="_count").to_frame()
    )
    scaled_rank = (col("_below") + col("_count")) * 100
    percentiles = [
        F.min(when(scaled_rank >= col("_total") * percent, col("_value"))).alias(name)
        for name, percent in percents.items()
    ]
    return (
        skew_join(ranked, totals, keys, null_safe=True).groupBy(*keys).agg(*percentiles)
    )
