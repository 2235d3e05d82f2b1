"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are assigned to the least-loaded shard in descending order of size.
No two shards then differ by more than the size of the largest group.

Groups of equal size are interchangeable, so the scheduler reads only a histogram of group sizes and emits
per-shard quotas for each size. A total of ``n`` bytes has fewer than ``sqrt(2n)`` distinct sizes, and they
are streamed, so the single sequential task keeps only the heap in memory. The result is identical to
scheduling the groups individually.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, greatest, lit, sequence

from clinicmart.functions.columns import ColumnOrName, as_column
from clinicmart.llm.rows import pack_row, unpack_row
from clinicmart.llm.workers import ship_library
from clinicmart.operators.joins import skew_join
from clinicmart.operators.sequences import Sequences
from clinicmart.sources.scratch import snapshot

_QUOTA_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("size", "shard", "first_rank", "last_rank")]
)
_RANKS_PER_QUOTA = 1024
_QUOTAS_PER_BATCH = 10_000


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    size: ColumnOrName,
    group: ColumnOrName,
    order: ColumnOrName = "doc_id",
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within that shard, sorted by ``order``.

    Rows with the same ``group`` share a shard regardless of the resulting size; null is a valid group.
    Group by a digest rather than a long text. A null or negative size counts as 0, and the minimum group size is 1.
    Ties in group size go to the lowest group key, and ties in shard load to the lowest shard number.
    Duplicate rows each get a slot, and empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_size = greatest(as_column(size).cast("bigint"), lit(0))
    packed = snapshot(
        pack_row(df, size=row_size, group=as_column(group), order=as_column(order))
    )
    groups = snapshot(
        packed.groupBy("group").agg(greatest(F.sum("size"), lit(1)).alias("size"))
    )

    ranked = Sequences.of(groups, ["size"], ["group"]).number_rows("rank").to_frame()
    group_shards = ranked.join(
        _shard_by_rank(groups, num_shards), ["size", "rank"]
    ).select("group", "shard")
    assigned = snapshot(skew_join(packed, group_shards, ["group"], null_safe=True))
    with_slots = Sequences.of(assigned, ["shard"], ["order", "group"]).sum_before(
        slot=lit(1)
    )
    return unpack_row(with_slots.to_frame(), "shard", "slot")


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _shard_by_rank(groups: DataFrame, num_shards: int) -> DataFrame:
    """Return the ``shard`` for each ``(size, rank)``, where ``rank`` numbers the groups of that size from 1."""

    def schedule(histogram: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size_counts = (
            pair
            for batch in histogram
            for pair in zip(batch["size"].to_pylist(), batch["count"].to_pylist())
        )
        quotas = _generate_quotas(size_counts, num_shards)
        while batch := list(islice(quotas, _QUOTAS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, _QUOTA_TYPE))

    ship_library(groups.sparkSession)
    sorted_histogram = (
        groups.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    plan = sorted_histogram.mapInArrow(
        schedule, "size bigint, shard bigint, first_rank bigint, last_rank bigint"
    )
    ranks = explode(sequence("first_rank", "last_rank"))
    return plan.repartition("size", "first_rank").select(
        "size", ranks.alias("rank"), col("shard").cast("int")
    )


def _generate_quotas(
    size_counts: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, int, int, int]]:
    heap = [(0, shard) for shard in range(num_shards)]
    for size, count in size_counts:
        n_assigned = 0
        for shard, quota in _assign_to_least_loaded(heap, size, count).items():
            for offset in range(n_assigned, n_assigned + quota, _RANKS_PER_QUOTA):
                yield size, shard, offset + 1, min(
                    offset + _RANKS_PER_QUOTA, n_assigned + quota
                )
            n_assigned += quota


def _assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter:
    """Assign equal-sized groups to the least-loaded shards and return the group count per shard.

    Updates the (load, shard) min-heap in place.
    """
    quotas = Counter()
    if count > len(heap):
        # Compute the water-filling level and bulk-assign the groups that fit entirely below it. Greedy assignment
        # would fill those positions anyway, and this leaves fewer heap operations than there are shards.
        cumulative_loads = accumulate(sorted(load for load, _ in heap))
        target_load = min(
            (load + size * count) // num_shards
            for num_shards, load in enumerate(cumulative_loads, 1)
        )
        quotas.update(
            {shard: max(target_load - load, 0) // size for load, shard in sorted(heap)}
        )
        heap[:] = sorted((load + size * quotas[shard], shard) for load, shard in heap)
    for _ in range(count - quotas.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        quotas[shard] += 1
    return quotas
