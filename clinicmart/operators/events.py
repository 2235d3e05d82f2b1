"""Matching events to other events of the same entity: same-day, previous, next or nearest.

A naive self-join compares every pair of an entity's events. These operators first aggregate the
candidates to one row per entity and day, so window size is bounded by the number of calendar days.
Events skip that pre-aggregation only when their key is known not to be hot.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode_outer,
    floor,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from clinicmart.functions.coding import first_match
from clinicmart.functions.columns import all_not_null
from clinicmart.operators.hot_keys import HotKeys, get_hot_key_threshold
from clinicmart.operators.joins import skew_join, split_hot_keys
from clinicmart.operators.sequences import Sequences
from clinicmart.sources.scratch import snapshot


def join_same_day_events(
    events: DataFrame,
    is_anchor: Column,
    keys: Sequence[str],
    row_id: str,
    roles: Mapping[str, Column],
    anchor_columns: Sequence[str],
    companion_columns: Sequence[str],
) -> DataFrame:
    """Match each distinct anchor, per role, to the other event with the same keys and the lowest ``row_id``.

    ``anchor_columns`` must include the keys and the id. Each role adds a struct of the id and the
    ``companion_columns``, or null if there is no match. An event is assigned the first role whose condition
    it meets. Duplicate rows count once, and null keys never match.

    Events are read and shuffled once. Only hot keys fall back to a more expensive aggregation and join.
    """
    role = when(
        all_not_null(*keys),
        first_match((condition, name) for name, condition in roles.items()),
    )
    tagged = events.select(
        *keys,
        when(is_anchor, struct(*anchor_columns)).alias("_anchor"),
        role.alias("_role"),
        struct(row_id, *companion_columns).alias("_event"),
    ).filter(isnotnull("_anchor") | isnotnull("_role"))

    hot = HotKeys.find(keys, events)
    if hot.table is None:
        return _match_events_by_window(tagged, keys, row_id, list(roles))
    hot_events, cold_events = split_hot_keys(tagged, hot)
    cold_result = _match_events_by_window(cold_events, keys, row_id, list(roles))
    return cold_result.unionByName(
        _match_events_by_aggregation(hot_events, keys, row_id, list(roles))
    )


def _match_events_by_window(
    df: DataFrame, keys: Sequence[str], row_id: str, roles: Sequence[str]
) -> DataFrame:
    def min_event(eligible: Column) -> Column:
        return F.min(when(eligible, col("_event"))).over(Window.partitionBy(*keys))

    has_role = {name: col("_role") == name for name in roles}
    is_not_best = {name: col("_event")[row_id] != col(name)[row_id] for name in roles}
    with_best = df.withColumns({name: min_event(has_role[name]) for name in roles})
    candidates = with_best.withColumns(
        {
            name: array(name, min_event(has_role[name] & is_not_best[name]))
            for name in roles
        }
    )
    anchors = (
        candidates.filter(isnotnull("_anchor"))
        .select(*keys, "_anchor", *roles)
        .distinct()
    )
    return _select_non_self_match(anchors, row_id, roles)


def _match_events_by_aggregation(
    df: DataFrame, keys: Sequence[str], row_id: str, roles: Sequence[str]
) -> DataFrame:
    anchors = df.filter(isnotnull("_anchor")).distinct()
    non_anchors = df.filter(isnull("_anchor")).withColumn("_rank", lit(0))

    # Only a role's top-ranked anchor can match itself, so keep the second as its fallback.
    anchor_rank = row_number().over(
        Window.partitionBy(*keys, "_role").orderBy("_event")
    )
    top_anchors = anchors.withColumn("_rank", anchor_rank).filter(col("_rank") <= 2)

    def min_event(role: str, excluded_rank: int) -> Column:
        return F.min(
            when(
                (col("_role") == role) & (col("_rank") != excluded_rank), col("_event")
            )
        )

    candidates = (
        top_anchors.unionByName(non_anchors)
        .filter(isnotnull("_role"))
        .groupBy(*keys)
        .agg(
            *(
                array(min_event(name, 2), min_event(name, 1)).alias(name)
                for name in roles
            )
        )
    )
    return _select_non_self_match(
        skew_join(anchors, candidates, keys, "left"), row_id, roles
    )


def _select_non_self_match(
    anchors: DataFrame, row_id: str, roles: Sequence[str]
) -> DataFrame:
    """Select the first of each role's two candidates, or the second if the first is the anchor itself."""

    def first_non_self(candidates: Column) -> Column:
        return when(
            candidates[0][row_id] == col("_anchor")[row_id], candidates[1]
        ).otherwise(candidates[0])

    return anchors.select(
        "_anchor.*", *(first_non_self(col(name)).alias(name) for name in roles)
    )


def events_by_day(
    events: DataFrame, keys: Sequence[str], day: str, **choices: Column
) -> DataFrame:
    """Aggregate events to one row per entity and day, with the minimum of each expression in ``choices``.

    Each expression should be null for ineligible events. Rows with a null key or day are dropped, as they
    can never match. The result is the input to ``previous_event``, ``next_event`` and ``nearest_event``.
    """
    valid_events = events.filter(all_not_null(*keys, day))
    return valid_events.groupBy(*keys, day).agg(
        *(F.min(value).alias(name) for name, value in choices.items())
    )


def with_day_context(
    events: DataFrame,
    output_filter: Column,
    hot: HotKeys,
    day: str,
    choices: Mapping[str, Column],
    context: Mapping[str, Column],
) -> DataFrame:
    """Return the events matching ``output_filter``, with their day's ``choices`` and ``context`` from other days.

    ``hot`` supplies the entity's key columns. ``choices`` works as in ``events_by_day``, and ``context`` is built
    from ``previous_event``, ``next_event`` and ``nearest_event``. An event with a null key or day gets nulls.
    Events are shuffled once. Only hot keys fall back to an aggregation and a join, in which case the events
    are read three times.
    """
    keys = list(hot.keys)
    hot_events, cold_events = (
        (None, events) if hot.table is None else split_hot_keys(events, hot)
    )
    candidates = {
        name: when(all_not_null(*keys, day), value) for name, value in choices.items()
    }
    daily_min = {
        name: F.min(name).over(_day_window(keys, day, 1).rangeBetween(0, 0))
        for name in choices
    }
    cold_result = (
        cold_events.withColumns({"_wanted": output_filter, **candidates})
        .withColumns(daily_min)
        .withColumns(context)
    )
    cold_result = cold_result.filter("_wanted").drop("_wanted")
    if hot_events is None:
        return cold_result
    daily_context = events_by_day(hot_events, keys, day, **choices).withColumns(context)
    return cold_result.unionByName(
        skew_join(hot_events.filter(output_filter), daily_context, [*keys, day], "left")
    )


def _day_window(keys: Sequence[str], day: str, direction: int) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(unix_date(day) * direction)


def _last_non_null_event(
    event_column: str, keys: Sequence[str], day: str, direction: int
) -> Column:
    preceding_window = _day_window(keys, day, direction).rangeBetween(
        Window.unboundedPreceding, -1
    )
    dated_event = when(
        isnotnull(event_column),
        struct(col(day).alias("day"), col(event_column).alias("event")),
    )
    return last(dated_event, ignorenulls=True).over(preceding_window)


def previous_event(event_column: str, keys: Sequence[str], day: str) -> Column:
    """Return a struct of ``day`` and ``event`` for the latest strictly earlier day with a non-null event."""
    return _last_non_null_event(event_column, keys, day, 1)


def next_event(event_column: str, keys: Sequence[str], day: str) -> Column:
    """Return a struct of ``day`` and ``event`` for the earliest strictly later day with a non-null event."""
    return _last_non_null_event(event_column, keys, day, -1)


def nearest_event(
    event_column: str, keys: Sequence[str], day: str, max_days_back: int
) -> Column:
    """Return the event from the nearest day, looking back at most ``max_days_back`` days and ahead without limit.

    Ties are broken by the lower value of ``event_column``.
    """
    before = previous_event(event_column, keys, day)
    after = next_event(event_column, keys, day)

    def with_distance(candidate: Column) -> Column:
        offset = datediff(candidate["day"], day)
        return when(
            offset >= -max_days_back,
            struct(F.abs(offset).alias("days"), candidate["event"].alias("event")),
        )

    return coalesce(
        event_column, least(with_distance(before), with_distance(after))["event"]
    )


def join_later_events(
    df: DataFrame, events: DataFrame, on: Sequence[str], day: str, event_day: str
) -> DataFrame:
    """Left join each row to every distinct event of the same entity on a later day.

    An entity whose events fit in one block (a few hundred rows) is joined directly. For larger entities, each row is
    joined only to the blocks after its own day, so the work scales with the output size and is spread across tasks.
    ``events`` is read more than once, so pass a materialised table.
    """
    valid_events = events.filter(all_not_null(*on, event_day))
    block_size = math.isqrt(get_hot_key_threshold(df.sparkSession))
    hot = HotKeys.find(on, valid_events, limit=block_size)
    is_later = col(event_day) > col(day)
    if hot.table is None:
        return skew_join(df, valid_events.distinct(), on, "left", where=is_later)
    (hot_df, cold_df), (hot_events, valid_events) = split_hot_keys(
        snapshot(df), hot
    ), split_hot_keys(valid_events, hot)
    direct_result = skew_join(
        cold_df.union(hot_df.filter(isnull(day))),
        valid_events.distinct(),
        on,
        "left",
        where=is_later,
    )
    return direct_result.union(
        _block_inequality_join(
            hot_df.filter(isnotnull(day)), hot_events, on, day, event_day, block_size
        )
    )


def _block_inequality_join(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    day: str,
    event_day: str,
    block_size: int,
) -> DataFrame:
    """Run a sort-based inequality join. Keys and days must be non-null on both sides.

    Both sides are sorted together. Per entity, rows are split into blocks in ascending order and events in descending
    order. Running counts identify which blocks of the other side contain a match, and records go only to those blocks.
    """
    row_columns, event_columns = (
        [name for name in side.columns if name not in on] for side in (df, events)
    )
    packed_rows = df.select(
        *on, col(day).alias("_at"), struct(*row_columns).alias("_row")
    )
    packed_events = events.distinct().select(
        *on, col(event_day).alias("_at"), struct(*event_columns).alias("_event")
    )
    timeline = snapshot(
        packed_rows.unionByName(packed_events, allowMissingColumns=True)
    )

    # Within a day, events sort first because their ``_row`` is null, so only strictly later events follow a row.
    ordered = Sequences.of(timeline, on, ["_at", "_row", "_event"])
    is_row = isnotnull("_row")
    with_counts = (
        ordered.sum_before(_rows=is_row.cast("int"))
        .sum_after(_events=(~is_row).cast("int"))
        .to_frame()
    )
    block_keys = [*on, "_rows", "_events"]

    def replicate_to_blocks(
        side: DataFrame, position_column: str, match_count_column: str
    ) -> DataFrame:
        blocks = when(
            col(match_count_column) > 0,
            sequence(lit(0), floor((col(match_count_column) - 1) / block_size)),
        )
        replicated = side.withColumns(
            {
                position_column: floor(col(position_column) / block_size),
                match_count_column: explode_outer(blocks),
            }
        )
        # An explicit partition count stops AQE from coalescing these small partitions.
        return replicated.repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *block_keys
        )

    left = replicate_to_blocks(
        with_counts.filter(is_row).select(*block_keys, "_row.*"), "_rows", "_events"
    )
    right = replicate_to_blocks(
        with_counts.filter(~is_row & (col("_rows") > 0)).select(
            *block_keys, "_event.*"
        ),
        "_events",
        "_rows",
    )
    conditions = [
        *(col(f"l.{name}") == col(f"r.{name}") for name in block_keys),
        col(event_day) > col(day),
    ]
    joined = left.alias("l").join(right.alias("r").hint("merge"), conditions, "left")
    return joined.select(*(f"l.{name}" for name in df.columns), *event_columns)


def number_episodes(
    events: DataFrame,
    keys: Sequence[str],
    day: str,
    max_gap_days: int,
    episode_column: str,
) -> DataFrame:
    """Assign a 1-based episode number to each distinct entity and day; a gap over ``max_gap_days`` starts a new one."""
    window = Window.partitionBy(*keys).orderBy(day)
    is_same_episode = datediff(day, lag(day).over(window)) <= max_gap_days
    days = (
        events.select(*keys, day)
        .distinct()
        .withColumn("_starts", when(is_same_episode, 0).otherwise(1))
    )
    return days.select(
        *keys, day, F.sum("_starts").over(window).cast("int").alias(episode_column)
    )
