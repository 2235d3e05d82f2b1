"""Merge overlapping date spans from several record types into one non-overlapping timeline.

Spans are split at the boundaries of fixed-size date blocks, and identical spans are deduplicated by
precedence. This bounds the size of a block regardless of how many records a key has, so each block can be
resolved within one row. Spans are never exploded into individual days or joined to each other.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
)

from clinicmart.functions.columns import any_of, is_distinct_from
from clinicmart.operators.ranking import top_n_per_key

FIRST_DAY = "first_day"
LAST_DAY = "last_day"
PRECEDENCE = "precedence"

_BLOCK_DAYS = 256


def overlay_spans(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key and maximal date range, ``first_day`` to ``last_day``, in which no value changes.

    Each layer has the keys, both dates (inclusive), a ``precedence`` (highest wins on overlap) and its own value
    columns. Days not covered by the first layer are dropped; gaps in the other layers produce nulls.
    """
    cols_by_layer = [
        layer.drop(*keys, FIRST_DAY, LAST_DAY, PRECEDENCE).columns for layer in layers
    ]
    value_cols = [name for layer_cols in cols_by_layer for name in layer_cols]
    numbered = (layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layers))
    spans = _split_spans_by_block(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered)
    )
    blocks = (
        top_n_per_key(spans, [*keys, "_layer", FIRST_DAY, LAST_DAY], [desc(PRECEDENCE)])
        .groupBy(*keys, "_block")
        .agg(
            collect_list(
                struct(PRECEDENCE, "_layer", FIRST_DAY, LAST_DAY, *value_cols)
            ).alias("_spans")
        )
    )
    top_spans = col("_winners")
    output_cols = (
        top_spans[i][name].alias(name)
        for i, layer_cols in enumerate(cols_by_layer)
        for name in layer_cols
    )
    segments = _build_segments(blocks, keys, len(layers)).filter(
        top_spans[0].isNotNull()
    )
    return _merge_adjacent_segments(
        segments.select(*keys, FIRST_DAY, LAST_DAY, *output_cols), keys, value_cols
    )


def _split_spans_by_block(spans: DataFrame) -> DataFrame:
    first_block_start = date_sub(
        FIRST_DAY, pmod(unix_date(FIRST_DAY), lit(_BLOCK_DAYS))
    )
    block_starts = explode(
        sequence(first_block_start, LAST_DAY, make_dt_interval(lit(_BLOCK_DAYS)))
    )
    clipped_dates = {
        FIRST_DAY: greatest(FIRST_DAY, "_block"),
        LAST_DAY: least(LAST_DAY, date_add("_block", _BLOCK_DAYS - 1)),
    }
    return (
        spans.filter(col(FIRST_DAY) <= col(LAST_DAY))
        .withColumn("_block", block_starts)
        .withColumns(clipped_dates)
    )


def _build_segments(
    blocks: DataFrame, keys: Sequence[str], num_layers: int
) -> DataFrame:
    """Split blocks into segments at span boundaries, with each layer's highest-precedence span in ``_winners``."""
    spans = col("_spans")
    boundaries = col("_changes")

    def get_top_span(layer: int, day: Column) -> Column:
        return array_max(
            F.filter(
                spans,
                lambda span: (span["_layer"] == layer)
                & day.between(span[FIRST_DAY], span[LAST_DAY]),
            )
        )

    def build_segment(day: Column, index: Column) -> Column:
        top_spans = array(
            *(get_top_span(layer, day) for layer in range(num_layers))
        ).alias("_winners")
        return struct(
            day.alias(FIRST_DAY),
            date_sub(boundaries[index + 1], 1).alias(LAST_DAY),
            top_spans,
        )

    exclusive_ends = transform(spans[LAST_DAY], lambda day: date_add(day, 1))
    with_boundaries = blocks.withColumn(
        "_changes", sort_array(array_union(spans[FIRST_DAY], exclusive_ends))
    )
    return with_boundaries.select(
        *keys,
        inline(transform(F.slice(boundaries, 1, size(boundaries) - 1), build_segment))
    )


def _merge_adjacent_segments(
    segments: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(FIRST_DAY)
    is_after_gap = is_distinct_from(lag(LAST_DAY).over(window), date_sub(FIRST_DAY, 1))
    is_changed = any_of(
        is_distinct_from(lag(name).over(window), name) for name in value_cols
    )
    return (
        segments.withColumn("_starts_run", is_after_gap | is_changed)
        .withColumn("_run", count_if("_starts_run").over(window))
        .groupBy(*keys, "_run", *value_cols)
        .agg(F.min(FIRST_DAY).alias(FIRST_DAY), F.max(LAST_DAY).alias(LAST_DAY))
        .select(*keys, FIRST_DAY, LAST_DAY, *value_cols)
    )
