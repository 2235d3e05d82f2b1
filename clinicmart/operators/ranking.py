"""Top-N and deduplication operators. End the sort order with a unique column for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, lit, pmod, when, xxhash64

from clinicmart.functions.columns import ColumnOrName

_CANDIDATES_PER_RANK = 8


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows per key. Null keys form their own group.

    Spark also applies the row number filter before the shuffle, so a hot key shuffles only ``n``
    rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") <= n)
        .drop("_position")
    )


def rank_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
    max_rows: int,
) -> DataFrame:
    """Return the first ``n`` rows per key with a 1-based rank. ``max_rows`` is an upper bound on the input size.

    For ``n`` above 1,000, Spark no longer applies the limit before the shuffle. Rows are therefore pre-filtered in
    rounds of salted top-N, so no task sorts more than a small multiple of ``n`` rows for one key.
    """
    buckets = max_rows // n
    while (buckets := buckets // _CANDIDATES_PER_RANK) > 1:
        df = top_n_per_key(
            df,
            [*keys, pmod(xxhash64(lit(buckets), *df.columns), lit(buckets))],
            order_by,
            n,
        )
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are exact duplicates.

    Unlike ``distinct``, this leaves the rows partitioned and sorted by the key, ready for a join on it.
    """
    return top_n_per_key(df, keys, keys)


def flag_first_occurrence(
    df: DataFrame,
    history: DataFrame,
    id_col: str,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[str],
    flag_col: str,
) -> DataFrame:
    """Flag the rows of ``df`` that are the first occurrence of their key in the full, unfiltered ``history``."""
    first_rows = top_n_per_key(history, keys, [*order_by, id_col]).select(
        id_col, lit(True).alias(flag_col)
    )
    return df.join(first_rows, id_col, "left").fillna(False, [flag_col])


def preview_latest(
    df: DataFrame,
    n: int,
    id_col: str,
    time_col: str,
    tie_breakers: Sequence[ColumnOrName],
    rank_col: str,
) -> DataFrame:
    """Return the latest ``n`` distinct rows, numbered from 1, with ties ordered by ``tie_breakers`` and ``id_col``.

    Deduplicating the whole table would need a full shuffle. Rows in different hash buckets are
    guaranteed to be distinct, so the latest timestamps of ``n`` buckets give a safe lower bound
    on ``time_col``, and older rows are filtered out before the shuffle.
    """
    bucket = pmod(xxhash64(id_col), lit(n * 16 + 1))
    bucket_bounds = df.groupBy(bucket).agg(
        F.max(time_col).alias("newest"), F.min(time_col).alias("oldest")
    )
    cutoff = when(count("newest") == n, F.min("newest")).otherwise(F.min("oldest"))
    is_recent = (
        col(time_col)
        >= bucket_bounds.orderBy(desc("newest")).limit(n).agg(cutoff).scalar()
    )

    order_by = [desc(time_col), *tie_breakers, id_col]
    latest = (
        df.filter(is_recent | isnull(time_col)).distinct().orderBy(*order_by).limit(n)
    )
    return latest.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )
