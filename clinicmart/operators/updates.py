"""Delete, update and upsert operators. Each returns the new table contents without publishing them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clinicmart.functions.coding import first_match
from clinicmart.functions.columns import (
    ColumnOrName,
    any_of,
    is_distinct_from,
    is_true,
    quoted,
)
from clinicmart.operators.joins import skew_join, split_by_bloom_filter
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.sources.scratch import Snapshot
from clinicmart.sources.sizing import materialise_for_large_join


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true. Rows where it is null are kept."""
    return df.filter(~is_true(condition))


def update_from(
    df: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    update_cols: Sequence[str],
    prefer: Sequence[ColumnOrName],
) -> DataFrame:
    """Overwrite ``update_cols`` with the matching source row's values, including nulls. No rows are inserted.

    If several source rows share a key, the first when ordered by ``prefer`` is used. If there are
    few updates, ``df`` is not shuffled.
    """
    updates = materialise_for_large_join(
        top_n_per_key(source, on, prefer).select(
            *on, struct(*update_cols).alias("_new")
        ),
        df,
    )
    new_row = col("_new")
    assignments = {
        name: when(new_row.isNotNull(), new_row[name]).otherwise(col(name))
        for name in update_cols
    }
    return skew_join(df, updates, on, "left").withColumns(assignments).drop("_new")


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    update_cols: Sequence[str],
    action_col: str,
) -> DataFrame:
    """Upsert ``source`` into ``target``: update ``update_cols`` in matched rows and insert unmatched rows in full.

    The key must be unique on both sides. ``action_col`` records whether a row was ``inserted``,
    ``updated`` or left ``unchanged``.
    """
    value_cols = [name for name in source.columns if name not in on]
    incoming = source.select(*on, struct(*value_cols).alias("_new"))
    joined = target.withColumn("_stored", lit(True)).join(incoming, list(on), "full")

    new_row = col("_new")
    is_insert = isnull("_stored")
    is_changed = new_row.isNotNull() & any_of(
        is_distinct_from(name, new_row[name]) for name in update_cols
    )
    assignments = {
        name: when(
            new_row.isNotNull() if name in update_cols else is_insert, new_row[name]
        ).otherwise(col(name))
        for name in value_cols
    }
    action = first_match(
        [(is_insert, "inserted"), (is_changed, "updated")], "unchanged"
    )
    return joined.withColumns({**assignments, action_col: action}).select(
        *target.columns, action_col
    )


def split_for_merge(
    target: DataFrame, source: DataFrame, on: Sequence[str], update_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the target rows to merge, the source rows to merge, and the target rows that can skip the merge.

    A target row can skip it if its key has no duplicates and the source has no changes for it. Source keys must be
    unique. The check shuffles only the target's key and ``update_cols``, regardless of the table's width.
    The target is read three times, so it should be materialised.
    """
    # For a single row, min() returns its value. Duplicate keys are merged regardless of their values.
    target_summary = target.groupBy(*on).agg(
        count("*").alias("_copies"),
        *(F.min(name).alias(f"_{name}") for name in update_cols),
    )
    joined = source.withColumn("_incoming", lit(True)).join(
        target_summary, list(on), "full"
    )
    needs_upsert = col("_incoming") & (
        isnull("_copies")
        | any_of(is_distinct_from(name, f"_{name}") for name in update_cols)
    )
    to_merge = joined.filter(needs_upsert | (col("_copies") > 1)).select(
        *source.columns, "_incoming"
    )
    pending = Snapshot.take(to_merge, keys=count("*"))
    affected, unaffected = split_by_bloom_filter(
        target, pending.rows.select(*on), pending.totals["keys"]
    )
    return affected, pending.rows.filter("_incoming").drop("_incoming"), unaffected


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with the table's new ``row_count``, ``rows_added`` and ``rows_removed``, counting duplicates.

    The comparison is null-safe and uses 128-bit fingerprints of all columns, so only the fingerprints are shuffled.
    """

    def fingerprint_rows(df: DataFrame, is_new: int) -> DataFrame:
        hash_inputs = [
            value
            for name in df.columns
            for value in (quoted(name).isNull(), quoted(name))
        ]
        return df.select(
            xxhash64(lit(0), *hash_inputs), xxhash64(lit(1), *hash_inputs), lit(is_new)
        )

    hashes = (
        fingerprint_rows(before, 0)
        .union(fingerprint_rows(after, 1))
        .toDF("high", "low", "is_new")
    )
    counts = hashes.groupBy("high", "low").agg(
        F.sum("is_new").alias("new"), F.sum(1 - col("is_new")).alias("old")
    )
    new, old = col("new"), col("old")
    metrics = {
        "row_count": new,
        "rows_added": new - least(new, old),
        "rows_removed": old - least(new, old),
    }
    return counts.agg(
        *(zeroifnull(F.sum(metric)).alias(name) for name, metric in metrics.items())
    )
