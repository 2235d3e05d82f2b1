"""Skew-tolerant window calculations that stay parallel when one key holds most of the rows.

A window sends all rows of a key to one task. Here the rows of a hot key are first range-partitioned into
consecutive blocks. Each block is windowed independently and then combined with a one-row summary of the
other blocks, which gives exactly the same result as a single window. Without hot keys, the plan is a
plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from clinicmart.functions.columns import ColumnOrName, as_column, is_distinct_from
from clinicmart.operators.hot_keys import HotKeys
from clinicmart.operators.joins import skew_join, split_hot_keys
from clinicmart.sources.scratch import snapshot

_MAX_BROADCAST_SUMMARIES = 100_000
_BLOCK = "_block"
_UNSPLIT_BLOCK = -1


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by key and sorted in ascending order, nulls first. Null keys form their own sequence.

    Start with ``Sequences.of``, add columns with the other methods, and finish with ``to_frame``.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    block_count: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> "Sequences":
        """Build sequences, splitting hot keys into blocks. As in a window, ties in ``order`` are non-deterministic.

        Long runs of ties, such as duplicate rows, are also split, by input partition.
        Passing ``hot_keys`` avoids counting the keys of ``df``; it may cover a subset of the key columns.
        The blocks are materialised because every downstream step must see the same boundaries.
        """
        hot_keys = hot_keys or HotKeys.find(keys, df)
        if hot_keys.table is None:
            return cls(df, keys, order)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_rows, other_rows = split_hot_keys(df, hot_keys)
        partitioned = hot_rows.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(num_partitions, *keys, *order, "_origin")
        blocks = snapshot(
            partitioned.drop("_origin").withColumn(_BLOCK, spark_partition_id())
        )
        rows = other_rows.withColumn(_BLOCK, lit(_UNSPLIT_BLOCK)).unionByName(blocks)
        return cls(rows, keys, order, blocks.select(*keys, _BLOCK).distinct().count())

    def to_frame(self) -> DataFrame:
        """Return the rows as a DataFrame, including the columns added so far."""
        return self.rows.drop(_BLOCK)

    def sum_before(self, **values: ColumnOrName) -> "Sequences":
        """Add the sum of each value over the preceding rows, defaulting to 0."""
        return self._scan(
            values,
            lambda value, window: coalesce(F.sum(value).over(_before(window)), lit(0)),
            summarise=F.sum,
            combine=_null_safe_add,
        )

    def sum_after(self, **values: ColumnOrName) -> "Sequences":
        """Add the sum of each value over the following rows, defaulting to 0."""

        # Subtract the running sum from the total: Spark recomputes an unbounded following frame for every row.
        def sum_following(value: ColumnOrName, window: WindowSpec) -> Column:
            frame_ends = (Window.unboundedFollowing, Window.currentRow)
            total, running_sum = (
                F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, end))
                for end in frame_ends
            )
            return coalesce(total, lit(0)) - coalesce(running_sum, lit(0))

        return self._scan(
            values, sum_following, summarise=F.sum, combine=_null_safe_add
        )

    def max_before(self, **values: ColumnOrName) -> "Sequences":
        """Add the maximum of each value over the preceding rows."""
        return self._scan(
            values,
            lambda value, window: F.max(value).over(_before(window)),
            summarise=F.max,
            combine=greatest,
        )

    def previous(self, **values: ColumnOrName) -> "Sequences":
        """Add each value from the previous row, like ``lag``."""
        return self._neighbour(values, lag, max_by)

    def following(self, **values: ColumnOrName) -> "Sequences":
        """Add each value from the next row, like ``lead``."""
        return self._neighbour(values, lead, min_by)

    def number_rows(self, output_col: str) -> "Sequences":
        """Add a 1-based row number within each key."""
        return self.sum_before(**{output_col: lit(1)})._with(
            {output_col: col(output_col) + 1}
        )

    def collapse_runs(
        self, is_run_start: Column, run_col: str, *aggregates: Column
    ) -> "Sequences":
        """Aggregate each run of consecutive rows into one row, numbered from 1 in ``run_col``.

        ``is_run_start`` must be true for the first row of every run, including the key's first row.
        """
        flagged = self._with({"_starts": when(is_run_start, 1).otherwise(0)})
        numbered = flagged.sum_before(**{run_col: "_starts"})._with(
            {run_col: col(run_col) + col("_starts")}
        )
        first_block = [F.min(_BLOCK).alias(_BLOCK)] if self.block_count else []
        runs = numbered.rows.groupBy(*self.keys, run_col).agg(*aggregates, *first_block)
        return replace(self, rows=runs, order=[run_col])

    def collapse_equal(
        self, value_col: str, run_col: str, *aggregates: Column
    ) -> "Sequences":
        """Apply ``collapse_runs`` to runs of equal ``value_col``, keeping that column. Equality is null-safe."""
        wrapped = struct(value_col)
        is_changed = is_distinct_from("_previous", wrapped)
        return self.previous(_previous=wrapped).collapse_runs(
            is_changed, run_col, F.min(value_col).alias(value_col), *aggregates
        )

    def _with(self, columns: Mapping[str, Column]) -> "Sequences":
        return replace(self, rows=self.rows.withColumns(columns))

    def _neighbour(
        self,
        values: Mapping[str, ColumnOrName],
        offset_fn: Callable[[Column], Column],
        boundary_fn: Callable[[Column, Column], Column],
    ) -> "Sequences":
        # Wrap values in a struct to distinguish a null value from a missing adjacent row in the block.
        wrapped = self._scan(
            {
                name: struct(as_column(value).alias("value"))
                for name, value in values.items()
            },
            lambda value, window: offset_fn(value).over(window),
            summarise=lambda value: boundary_fn(value, struct(*self.order)),
            combine=coalesce,
        )
        return wrapped._with({name: col(name)["value"] for name in values})

    def _scan(
        self,
        values: Mapping[str, ColumnOrName],
        window_fn: Callable[[ColumnOrName, WindowSpec], Column],
        summarise: Callable[[ColumnOrName], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "Sequences":
        """Apply ``window_fn`` within each block, then across block summaries. It must exclude the current row."""
        block_keys = [*self.keys, _BLOCK] if self.block_count else self.keys
        block_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        partial = self._with(
            {name: window_fn(value, block_window) for name, value in values.items()}
        )
        if not self.block_count:
            return partial

        summary_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        summaries = (
            self.rows.filter(col(_BLOCK) != _UNSPLIT_BLOCK)
            .groupBy(*block_keys)
            .agg(*(summarise(value).alias(name) for name, value in values.items()))
            .select(
                *block_keys,
                struct(
                    *(window_fn(name, summary_window).alias(name) for name in values)
                ).alias("_carried"),
            )
        )
        if self.block_count <= _MAX_BROADCAST_SUMMARIES:
            summaries = broadcast(summaries)
        rows = skew_join(partial.rows, summaries, block_keys, "left", null_safe=True)
        rows = rows.withColumns(
            {name: combine(col(name), col("_carried")[name]) for name in values}
        )
        return replace(self, rows=rows.drop("_carried"))
