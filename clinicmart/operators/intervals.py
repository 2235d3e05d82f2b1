"""Joins and aggregations over points and intervals in time.

The cost of joining points to their containing intervals grows with the product of the input sizes. When only
aggregates are needed, these operators use a sweep line over the sorted endpoints, which grows with their sum.
An interval with a null bound, or one that ends before it starts, is treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    explode,
    flatten,
    inline,
    isnotnull,
    lead,
    lit,
    log2,
    sequence,
    shiftright,
    struct,
    transform,
    unix_date,
    when,
)

from clinicmart.functions.columns import all_not_null, is_true, sums
from clinicmart.functions.dates import date_of
from clinicmart.operators.hot_keys import HotKeys
from clinicmart.operators.joins import anti_join, prefilter_by_keys
from clinicmart.operators.products import product_join
from clinicmart.operators.sequences import Sequences
from clinicmart.sources.scratch import Snapshot, snapshot
from clinicmart.sources.sizing import is_small

# Both bounds are inclusive, so at the same instant starts sort before points and ends sort after them.
_OPENS, _POINT, _CLOSES = 0, 1, 2


def _explode_endpoints(intervals: DataFrame, start: str, end: str) -> DataFrame:
    endpoints = [
        struct(col(bound).alias("_at"), lit(kind).alias("_kind"))
        for bound, kind in ((start, _OPENS), (end, _CLOSES))
    ]
    return intervals.select("*", inline(array(*endpoints)))


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    at: str,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Join each point to every interval with the same key where ``start <= at <= end``.

    Each interval is split into aligned bins of 1, 2, 4, ... days, at most two of each width, so a century takes
    fewer than thirty rows. A point falls in one bin of each width. Only bins covered by an interval are joined,
    and a bin with many points and many intervals is spread across tasks. ``how`` must be inner or left.
    Both sides of a left join are read more than once, so pass materialised tables.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"An interval join is inner or left, not {how}")
    valid_intervals = intervals.filter(all_not_null(*on) & (col(start) <= col(end)))
    bins = Snapshot.take(
        valid_intervals.select("*", inline(_covering_bins(start, end))),
        levels=collect_set("_level"),
    )

    keys = [*on, "_level", "_bin"]
    epoch_day = unix_date(date_of(at))
    point_bins = (
        _bin(lit(level), shiftright(epoch_day, level))
        for level in sorted(bins.totals["levels"]) or [0]
    )
    probes = points.filter(all_not_null(*on, at)).select(
        "*", inline(array(*point_bins))
    )
    if not is_small(points):
        probes = snapshot(*prefilter_by_keys(bins.rows.select(*keys), probes))
    joined = product_join([probes, bins.rows], keys).filter(
        col(at).between(col(start), col(end))
    )
    joined = joined.select(*points.columns, *valid_intervals.drop(*on).columns)
    if how == "inner":
        return joined

    distinct_points = probes.select(*on, at).distinct()
    hot = HotKeys.find(on, probes, valid_intervals)
    matched_points = count_covering_intervals(
        distinct_points, valid_intervals, on, at, start, end, "_count", hot
    ).filter(col("_count") > 0)
    matched_points = matched_points.withColumn(
        at, col(at).cast(points.schema[at].dataType)
    )
    return joined.unionByName(
        anti_join(points, matched_points, [*on, at]), allowMissingColumns=True
    )


def _bin(level: Column, index: Column) -> Column:
    """Return a struct identifying the bin of ``2 ** level`` days that starts at epoch day ``index * 2 ** level``."""
    return struct(level.alias("_level"), index.alias("_bin"))


def _covering_bins(start: str, end: str) -> Column:
    """Return the fewest bins that exactly cover an interval's days: those inside it whose sibling bins are not."""
    start_day = unix_date(date_of(start))
    end_exclusive = unix_date(date_of(end)) + 1

    def boundary_bins(level: Column) -> Column:
        low = -call_function("shiftright", -start_day, level)
        high = call_function("shiftright", end_exclusive, level) - 1
        candidates = [(low, low % 2 != 0), (high, high % 2 == 0)]
        return array(
            *(
                when((low <= high) & is_unpaired, _bin(level, index))
                for index, is_unpaired in candidates
            )
        )

    levels = sequence(lit(0), ceil(log2(end_exclusive - start_day)).cast("int"))
    return array_compact(flatten(transform(levels, boundary_bins)))


def sum_over_intervals(
    intervals: DataFrame,
    points: DataFrame,
    on: Sequence[str],
    row_id: str,
    at: str,
    start: str,
    end: str,
    **measures: Column,
) -> DataFrame:
    """Add to each interval the sum of each measure over points with the same key where ``start <= at <= end``.

    A sum with no values is 0. ``row_id`` must uniquely identify an interval.
    """
    point_totals = (
        points.filter(all_not_null(*on, at))
        .groupBy(*on, col(at).alias("_at"))
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .withColumn("_kind", lit(_POINT))
    )
    timeline = _explode_endpoints(intervals, start, end).unionByName(
        point_totals, allowMissingColumns=True
    )
    ordered = Sequences.of(
        timeline, on, ["_at", "_kind", row_id], HotKeys.find(on, intervals, points)
    )
    running_totals = ordered.sum_before(**{name: name for name in measures})
    sign = when(col(start) <= col(end), col("_kind") - _POINT).otherwise(0)
    return (
        running_totals.to_frame()
        .filter(col("_kind") != _POINT)
        .groupBy(*intervals.columns)
        .agg(*(F.sum(sign * col(name)).alias(name) for name in measures))
    )


def count_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    at: str,
    start: str,
    end: str,
    count_column: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add to each point the number of intervals with the same key where ``start <= at <= end``.

    Key matching is null-safe. Pre-aggregate the points to a few rows per key and instant.
    """
    deltas = (
        _explode_endpoints(intervals.filter(col(start) <= col(end)), start, end)
        .groupBy(*on, col("_at").alias(at), "_kind")
        .agg(F.sum(_POINT - col("_kind")).alias(count_column))
    )
    timeline = points.withColumn("_kind", lit(_POINT)).unionByName(
        deltas, allowMissingColumns=True
    )
    running_counts = Sequences.of(timeline, on, [at, "_kind"], hot).sum_before(
        **{count_column: count_column}
    )
    return running_counts.to_frame().filter(col("_kind") == _POINT).drop("_kind")


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    row_id: str,
    start: str,
    end: str,
    count_column: str,
) -> DataFrame:
    """Merge each key's intervals that overlap or touch, directly or transitively, and count how many were merged."""
    ordered = Sequences.of(intervals, keys, [start, row_id]).max_before(_reach=end)
    merged = ordered.collapse_runs(
        ~is_true(col(start) <= col("_reach")),
        "_number",
        F.min(start).alias(start),
        F.max(end).alias(end),
        count("*").alias(count_column),
    )
    return merged.to_frame().drop("_number")


def count_spans_by_day(
    df: DataFrame, keys: Sequence[str], day: str, **spans: tuple[Column, Column]
) -> DataFrame:
    """Count, per key and day, the rows whose (first day, last day) span includes that day.

    Each named span produces one count column; days on which all counts are 0 are omitted. Each span becomes
    a +1 and a -1 delta, and only the running totals are exploded to one row per day.
    """

    def make_delta(span_name: str, effective_day: Column, change: int) -> Column:
        first, last = spans[span_name]
        changes = [
            lit(change if name == span_name else 0).alias(name) for name in spans
        ]
        return when(first <= last, struct(effective_day.alias(day), *changes))

    increments = [make_delta(name, first, 1) for name, (first, _) in spans.items()]
    decrements = [
        make_delta(name, date_add(last, 1), -1) for name, (_, last) in spans.items()
    ]
    deltas = df.select(*keys, inline(array(*increments, *decrements))).filter(
        isnotnull(day)
    )
    window = Window.partitionBy(*keys).orderBy(day)
    running_counts = (
        deltas.groupBy(*keys, day)
        .agg(*sums(*spans))
        .withColumns(
            {
                "_next": lead(day).over(window),
                **{name: F.sum(name).over(window) for name in spans},
            }
        )
        .filter(sum(col(name) for name in spans) > 0)
    )
    return running_counts.select(
        explode(sequence(day, date_sub("_next", 1))).alias(day), *keys, *spans
    )
