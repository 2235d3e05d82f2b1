"""Stream-static join of each micro-batch against a lookup table that does not change while the stream runs."""

from contextlib import AbstractContextManager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from clinicmart.operators.joins import skew_join
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.sizing import fits_broadcast


class StaticLookup(AbstractContextManager):
    """A narrow lookup table with one row per key, prepared once and reused by all batches in a ``with`` block.

    A small table is broadcast. A large one is repartitioned and sorted by the join key on first use, then
    persisted to executor disk. Its lineage is preserved, so Spark can recompute partitions after executor loss.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = rows
        self._key = key
        self._by_key: DataFrame | None = None

    def join(self, batch_df: DataFrame) -> DataFrame:
        """Inner join with a batch, which is read once and in full. Only matching lookup rows are reshuffled."""
        batch_df = snapshot(batch_df)
        if fits_broadcast(self._rows):
            return batch_df.join(broadcast(self._rows), self._key)
        # Semi join on the batch's distinct keys first, so that the second join can still split hot keys.
        matched_df = self._partitioned().join(
            batch_df.select(self._key).distinct(), self._key, "left_semi"
        )
        return skew_join(batch_df, matched_df, [self._key])

    def __exit__(self, *exc_info: object) -> None:
        if self._by_key is not None:
            self._by_key.unpersist()

    def _partitioned(self) -> DataFrame:
        if self._by_key is None:
            num_partitions = int(
                self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            sorted_df = self._rows.repartition(
                num_partitions, self._key
            ).sortWithinPartitions(self._key)
            self._by_key = sorted_df.persist(StorageLevel.DISK_ONLY)
            # Materialize the cache: Spark only knows a cached table's partitioning once it has been computed.
            self._by_key.count()
        return self._by_key
