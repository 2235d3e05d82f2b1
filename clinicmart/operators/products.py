"""Many-to-many joins with high fan-out, where a small input produces a very large output.

AQE detects skew from a join's input size, so it would leave a high fan-out key to a single task. Here each
side of such a key is salted, and every combination of salts (a grid cell) is joined independently.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    ceil,
    col,
    count_if,
    explode_outer,
    floor,
    greatest,
    isnull,
    lit,
    sequence,
    size,
    transform,
    zeroifnull,
)

from clinicmart.functions.columns import ColumnOrName, all_not_null, all_of
from clinicmart.operators.hot_keys import get_hot_key_threshold, compute_salt
from clinicmart.operators.joins import skew_join
from clinicmart.sources.sizing import broadcast_if_small, snapshot_with_size


def product_join(
    sides: Sequence[DataFrame],
    on: Sequence[str],
    how: str = "inner",
    *,
    bounds: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Inner or left join the first side to each remaining side, spreading high fan-out keys across tasks.

    The keys are counted first, which triggers a Spark job. If none has a high fan-out, the plan is just the plain
    joins, which share one partitioning. ``bounds`` optionally replaces the sides in that count with tables that
    are cheaper to read and have at least as many rows per key.
    """
    on = list(on)
    large_keys = (
        None
        if bounds and _find_large_product_keys(bounds, on).isEmpty()
        else snapshot_with_size(_find_large_product_keys(sides, on))
    )
    if large_keys is None or not large_keys.totals["rows"]:
        return reduce(lambda left, right: left.join(right, on, how), sides)

    grid = broadcast_if_small(large_keys)
    joined, *right_sides = (
        _replicate_to_grid_cells(side, index, grid, on)
        for index, side in enumerate(sides)
    )
    match_flags = [f"_matched_{index}" for index in range(1, len(sides))]
    for right_side, flag in zip(right_sides, match_flags):
        joined = joined.join(
            right_side.drop("_slices").withColumn(flag, lit(True)), [*on, "_cell"], how
        )
    # A side with multiple salts always has rows, so drop the unmatched rows produced by unused salt values.
    is_valid = all_of(
        col(flag) | (col("_slices")[index] == 1)
        for index, flag in enumerate(match_flags, 1)
    )
    return joined.filter(isnull("_slices") | is_valid).drop(
        "_slices", "_cell", *match_flags
    )


def _find_large_product_keys(sides: Sequence[DataFrame], on: list[str]) -> DataFrame:
    """Return the keys whose join output is too large for one task, with each side's salt count in ``_slices``."""
    threshold = get_hot_key_threshold(sides[0].sparkSession)
    tagged = (
        side.select(*on, lit(index).alias("_side")) for index, side in enumerate(sides)
    )
    counts = (
        greatest(count_if(col("_side") == index), lit(1.0))
        for index in range(len(sides))
    )
    key_counts = (
        reduce(DataFrame.union, tagged)
        .filter(all_not_null(*on))
        .groupBy(*on)
        .agg(array(*counts).alias("_rows"))
    )

    rows_per_salt = F.pow(lit(threshold), 1 / size(array_remove("_rows", 1.0)))
    large_keys = key_counts.filter(
        math.prod(col("_rows")[index] for index in range(len(sides))) > threshold
    )
    return large_keys.select(
        *on,
        transform("_rows", lambda row_count: ceil(row_count / rows_per_salt)).alias(
            "_slices"
        ),
    )


def _replicate_to_grid_cells(
    side: DataFrame, side_index: int, grid: DataFrame, on: list[str]
) -> DataFrame:
    """Replicate each row to every grid cell for its salt. A cell id is mixed-radix, with one salt digit per side."""

    def count_cells(salt_counts: ColumnOrName) -> Column:
        return aggregate(salt_counts, lit(1).cast("bigint"), lambda acc, x: acc * x)

    num_salts = col("_slices")[side_index]
    stride = count_cells(F.slice("_slices", 1, side_index))
    salt = compute_salt(side, num_salts)
    replicas = explode_outer(
        sequence(lit(0), floor(count_cells("_slices") / num_salts) - 1)
    )
    replica_index = col("_cell")
    cell_id = (
        floor(replica_index / stride) * num_salts + salt
    ) * stride + replica_index % stride
    replicated = (
        skew_join(side, grid, on, "left")
        .withColumn("_cell", replicas)
        .withColumn("_cell", zeroifnull(cell_id))
    )
    # An explicit partition count stops AQE from coalescing these small partitions.
    return replicated.repartition(
        int(side.sparkSession.conf.get("spark.sql.shuffle.partitions")), *on, "_cell"
    )
