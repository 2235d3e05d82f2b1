"""Table size estimation for choosing broadcast joins.

File size alone is unreliable, because Parquet can compress gigabytes of repetitive rows into a few megabytes.
The decoded size is estimated instead by counting rows and summing their widths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    count,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from clinicmart.functions.columns import quoted
from clinicmart.sources.scratch import Snapshot

MAX_BROADCAST_BYTES = 10 * 1024 * 1024

_SLOT_BYTES = 8
_SIZE_CACHE_MAX_ENTRIES = 256

_decoded_size_cache: dict[tuple[int, int], int] = {}


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and is very large if they are unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether the source files are so small that avoiding a shuffle would cost more than the shuffle."""
    plan = df._jdf.queryExecution().optimizedPlan()
    if int(plan.stats().sizeInBytes()) <= MAX_BROADCAST_BYTES:
        return True
    # Spark estimates a join as the product of its input sizes, even for a simple lookup, so sum the leaves instead.
    leaves = plan.collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(sizes) <= MAX_BROADCAST_BYTES


def fits_broadcast(table: DataFrame | Snapshot) -> bool:
    """Return whether a stored table, or a snapshot from ``snapshot_with_size``, is small enough to broadcast.

    A table that is small on disk is scanned once to measure its decoded size.
    """
    if isinstance(table, Snapshot):
        return table.totals["bytes"] <= MAX_BROADCAST_BYTES
    return is_small(table) and _get_decoded_size(table) <= MAX_BROADCAST_BYTES


def broadcast_if_small(table: DataFrame | Snapshot) -> DataFrame:
    """Return the DataFrame with a broadcast hint if ``fits_broadcast`` is true; otherwise joins use a shuffle."""
    df = table.rows if isinstance(table, Snapshot) else table
    if fits_broadcast(table):
        return broadcast(df)
    # Force a sort-merge join where Spark would otherwise auto-broadcast based on file size.
    return df.hint("merge") if is_small(df) else df


def snapshot_with_size(df: DataFrame, **metrics: Column) -> Snapshot:
    """Create a snapshot whose ``totals`` include the row count (``rows``) and decoded size (``bytes``)."""
    return Snapshot.take(df, rows=count("*"), bytes=_total_bytes(df.schema), **metrics)


def materialise_for_join(df: DataFrame) -> DataFrame:
    """Materialise a join input to measure its actual size, and add a broadcast hint if it is small enough.

    Adaptive query execution would also detect a small input, but only after shuffling the large one.
    """
    return broadcast_if_small(snapshot_with_size(df))


def materialise_for_large_join(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Apply ``materialise_for_join`` to ``df``, unless the other join input is small enough to shuffle cheaply."""
    return df if is_small(other_df) else materialise_for_join(df)


def _get_decoded_size(df: DataFrame) -> int:
    cache_key = df.semanticHash(), estimate_size_bytes(df)
    if (size := _decoded_size_cache.get(cache_key)) is None:
        if len(_decoded_size_cache) >= _SIZE_CACHE_MAX_ENTRIES:
            _decoded_size_cache.clear()
        size = _decoded_size_cache[cache_key] = (
            df.coalesce(1).agg(_total_bytes(df.schema)).first()[0]
        )
    return size


def _total_bytes(schema: StructType) -> Column:
    field_sizes = (
        _variable_width_bytes(quoted(field.name), field.dataType)
        for field in schema
        if _is_variable_width(field.dataType)
    )
    return coalesce(F.sum(sum(field_sizes, _slot_bytes(len(schema) + 1))), lit(0))


def _is_variable_width(kind: DataType) -> bool:
    return isinstance(kind, StringType | BinaryType | ArrayType | MapType | StructType)


def _slot_bytes(num_slots: Column | int) -> Column:
    return lit(num_slots).cast("bigint") * _SLOT_BYTES


def _variable_width_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the bytes a variable-width value uses in addition to its fixed-width slot in the row."""
    if isinstance(kind, StructType):
        field_sizes = (
            _variable_width_bytes(value[field.name], field.dataType)
            for field in kind
            if _is_variable_width(field.dataType)
        )
        return sum(field_sizes, _slot_bytes(len(kind) + 1))
    if isinstance(kind, MapType):
        keys_type = ArrayType(kind.keyType)
        values_type = ArrayType(kind.valueType)
        return _variable_width_bytes(
            map_keys(value), keys_type
        ) + _variable_width_bytes(map_values(value), values_type)
    if not isinstance(kind, ArrayType):
        return coalesce(octet_length(value), lit(0))
    size = _slot_bytes(array_size(value) + 1)
    if _is_variable_width(kind.elementType):
        size = aggregate(
            value,
            size,
            lambda acc, element: acc + _variable_width_bytes(element, kind.elementType),
        )
    return coalesce(size, lit(0))
