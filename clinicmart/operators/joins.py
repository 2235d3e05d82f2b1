"""Equi-joins between large tables whose join keys may be heavily skewed."""

import zlib
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    xxhash64,
)

from clinicmart.functions.columns import all_not_null, all_of, is_distinct_from
from clinicmart.operators.bloom import BloomFilter
from clinicmart.operators.hot_keys import HotKeys, compute_salt
from clinicmart.sources.scratch import Snapshot
from clinicmart.sources.sizing import (
    broadcast_if_small,
    fits_broadcast,
    is_small,
    materialise_for_join,
    snapshot_with_size,
)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) join that spreads hot keys across tasks.

    AQE splits a skewed partition only when both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. That rules out the common case of joining rows to
    an aggregate grouped by the same key. Adding a hash of the keys to the join condition gives the
    join its own partitioning. Only the left side of a left join can be split, so pre-aggregate the
    right side to a few rows per key.

    Co-bucketed sides are joined without a full shuffle. Their keys are counted first, and only the
    rows with hot keys are shuffled.

    The result keeps the left side's key columns. ``where`` is an additional join condition, and
    ``null_safe`` lets null keys match each other.
    """
    _require_same_types(left, right, on)
    join = partial(_join, on=on, how=how, where=where, null_safe=null_safe)
    if not _are_co_bucketed(left, right, join):
        return join(left, right)
    hot = (
        HotKeys.find_in_any(on, left, right)
        if how == "inner"
        else HotKeys.find(on, left)
    )
    if hot.table is None:
        return join(left, right, splittable=False)
    (hot_left, left), (hot_right, right) = split_hot_keys(left, hot), split_hot_keys(
        right, hot
    )
    return join(left, right, splittable=False).union(join(hot_left, hot_right))


def split_hot_keys(df: DataFrame, hot: HotKeys) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows with hot keys and all other rows. Requires at least one hot key."""
    # A plain filter on the hottest key is pushed down to the scan, enabling data skipping in files sorted by key.
    prefiltered = (
        df
        if hot.hottest is None
        else df.filter(is_distinct_from(hot.keys[0], lit(hot.hottest)))
    )
    join = partial(_join, right=hot.table, on=hot.keys, null_safe=True)
    return join(df, how="left_semi"), join(prefiltered, how="left_anti")


def expand_children(
    parents: DataFrame,
    children: DataFrame,
    on: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run a one-to-many left join that stays parallel when one parent has most of the children.

    Spark cannot split the right side of a left join, so hot keys are salted: each child gets a salt, the
    parent is replicated once per salt value, and the salt is added to the join key. This also spreads
    duplicate children. Only parents without children get nulls. Pass ``hot`` if the children's hot keys
    are already known.
    """
    hot = hot or HotKeys.find(on, children)
    if hot.table is None:
        return skew_join(parents, children, on, "left")
    if not _are_co_bucketed(parents, children, partial(_join, on=on, how="left")):
        return _salted_join(parents, children, on, hot)
    (hot_parents, parents), (hot_children, children) = split_hot_keys(
        parents, hot
    ), split_hot_keys(children, hot)
    return skew_join(parents, children, on, "left").union(
        _salted_join(hot_parents, hot_children, on, hot)
    )


def anti_join(df: DataFrame, excluded_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or absent from ``excluded_df``, avoiding a shuffle of those rows.

    If the keys are too large to broadcast, a Bloom filter is built from them. Rows it rules out skip the shuffle,
    and only possible matches go through the exact join. ``df`` is then read twice, so pass a materialised table.
    """
    _require_same_types(df, excluded_df, on)
    keys_df = excluded_df.select(*on).distinct()
    if is_small(df):
        return skew_join(df, keys_df, on, "left_anti")
    key_snapshot = snapshot_with_size(keys_df)
    if fits_broadcast(key_snapshot) or not BloomFilter.suits(
        key_snapshot.totals["rows"]
    ):
        return skew_join(df, broadcast_if_small(key_snapshot), on, "left_anti")
    may_match = _bloom_might_contain(key_snapshot)
    return df.filter(~may_match).union(
        skew_join(
            df.filter(may_match), broadcast_if_small(key_snapshot), on, "left_anti"
        )
    )


def prefilter_by_keys(keys_df: DataFrame, *tables: DataFrame) -> Sequence[DataFrame]:
    """Filter large tables at scan time to the rows that may match ``keys_df``, ahead of joins on those keys.

    If the keys are too large to broadcast, a Bloom filter is used, which admits a few false positives. The tables
    are returned unfiltered if they are all small, or if there are too many keys even for a Bloom filter.
    """
    if all(map(is_small, tables)):
        return tables
    key_snapshot = snapshot_with_size(keys_df.distinct())
    if fits_broadcast(key_snapshot):
        return [
            skew_join(table, broadcast(key_snapshot.rows), keys_df.columns, "left_semi")
            for table in tables
        ]
    if not BloomFilter.suits(key_snapshot.totals["rows"]):
        return tables
    for table in tables:
        _require_same_types(table, keys_df, keys_df.columns)
    may_match = _bloom_might_contain(key_snapshot)
    return [table.filter(may_match) for table in tables]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not. Null counts as a key.

    Both outputs are filtered at scan time by a Bloom filter of bounded size. If ``num_keys`` exceeds its capacity,
    every row is treated as a possible match.
    """
    _require_same_types(df, keys_df, keys_df.columns)
    if not BloomFilter.suits(num_keys):
        return df, df.limit(0)
    key_hash = xxhash64(*keys_df.columns)
    may_match = BloomFilter.of(keys_df, key_hash, num_keys).may_hold(key_hash)
    return df.filter(may_match), df.filter(~may_match)


def lookup_by_foreign_key(
    df: DataFrame, foreign_key: str, target: DataFrame, key: str, **outputs: str
) -> DataFrame:
    """Add columns from the target row that ``foreign_key`` references, as in ``manager="display_name"``.

    A null or unmatched foreign key produces nulls. The target may be ``df`` itself.
    """
    lookup_df = target.select(key, *outputs.values()).toDF(foreign_key, *outputs)
    return skew_join(df, lookup_df, [foreign_key], "left")


def _require_same_types(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    """Equal numbers of different types hash differently."""
    for key in on:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"Join key {key} has different types on the two sides")


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None = None,
    null_safe: bool = False,
    splittable: bool = True,
) -> DataFrame:
    right_keys = [f"_right_{key}" for key in on]
    seed = lit(zlib.crc32(",".join(left.columns + right.columns).encode()))
    conditions = (
        [xxhash64(seed, *on) == xxhash64(seed, *right_keys)] if splittable else []
    )
    for key, right_key in zip(on, right_keys):
        conditions.append(
            equal_null(key, right_key) if null_safe else col(key) == col(right_key)
        )
    if where is not None:
        conditions.append(where)
    renamed = right.withColumnsRenamed(dict(zip(on, right_keys)))
    return left.join(renamed, all_of(conditions), how).drop(*right_keys)


def _are_co_bucketed(
    left: DataFrame, right: DataFrame, join: Callable[..., DataFrame]
) -> bool:
    """Return whether bucketing lets Spark skip the shuffle on both sides. Only catalog tables can be bucketed."""
    plan_leaves = (
        side._jdf.queryExecution().analyzed().collectLeaves().mkString()
        for side in (right, left)
    )
    if not all("spark_catalog." in leaves for leaves in plan_leaves):
        return False
    plain_plan, splittable_plan = (
        join(left, right, splittable=is_splittable)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        for is_splittable in (False, True)
    )
    shuffle_node = "Exchange hashpartitioning"
    return (
        "Bucketed: true" in plain_plan
        and splittable_plan.count(shuffle_node) - plain_plan.count(shuffle_node) >= 2
    )


def _salted_join(
    parents: DataFrame, children: DataFrame, on: Sequence[str], hot: HotKeys
) -> DataFrame:
    with_salt_counts = _join(children, hot.table, hot.keys, "left")
    num_salts = coalesce("_slices", lit(1))
    salted_keys = materialise_for_join(
        with_salt_counts.filter(isnotnull("_slices")).select(*on, "_slices").distinct()
    )
    salted_children = with_salt_counts.withColumns(
        {"_slice": compute_salt(children, num_salts), "_matched": lit(True)}
    ).drop("_slices")
    replicated_parents = skew_join(parents, salted_keys, on, "left").withColumn(
        "_slice", explode(sequence(lit(0), num_salts - 1))
    )
    joined = _join(replicated_parents, salted_children, [*on, "_slice"], "left")
    # A salted key always has children, so drop the unmatched rows produced by unused salt values.
    return joined.filter(isnull("_slices") | col("_matched")).drop(
        "_slices", "_slice", "_matched"
    )


def _bloom_might_contain(key_snapshot: Snapshot) -> Column:
    """Return a predicate, never null, that tests a row's key against a Bloom filter of the snapshot's keys."""
    key_hash = xxhash64(*key_snapshot.rows.columns)
    return all_not_null(*key_snapshot.rows.columns) & BloomFilter.of(
        key_snapshot.rows, key_hash, key_snapshot.totals["rows"]
    ).may_hold(key_hash)
