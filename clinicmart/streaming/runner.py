"""Read landed files as a stream and process them with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clinicmart.sources.files import Folder
from clinicmart.sources.scratch import snapshot_scope
from clinicmart.sources.sizing import estimate_size_bytes
from clinicmart.sources.store import PublishedTable
from clinicmart.sources.warehouse import Warehouse
from clinicmart.streaming.intake import IngestionTracker, get_file_lookup_options

MAX_BATCH_BYTES_KEY = "spark.clinicmart.maxBatchBytes"
DEFAULT_MAX_BATCH_BYTES = 4 * 1024**3

# State never expires, so store it on disk rather than on the heap.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_TABLE_BYTES_PER_PARTITION = 32 * 1024**2
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamSource:
    """A stream of a warehouse table's new rows, read from a Parquet landing folder or else the table itself.

    Only the given columns are read, or all if none are given. Set ``ignores_repeats`` if the job
    tolerates duplicate rows, which allows the table and the landing folder to overlap.
    """

    warehouse: Warehouse
    table: str
    landing: str | None
    columns: Sequence[str] = ()
    ignores_repeats: bool = False

    def process(
        self,
        transform: Callable[[DataFrame], DataFrame],
        target: PublishedTable,
        write_batch: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> None:
        """Apply ``transform`` to rows received since the last call, pass each batch to ``write_batch``, then stop.

        ``write_batch`` must finish by publishing to ``target`` with the tag it is given. The tag is
        stable when Spark retries a batch after a failure, which makes the write idempotent. The
        checkpoint is stored inside the target's folder, so the two are always reset together.

        Spark commits state only while computing a batch, so after a stateful ``transform`` the whole
        batch must be consumed. A join alone does not guarantee that. Snapshots are scoped to their batch.
        """
        spark = self.warehouse.spark
        state_path = f"{target.path}/_stream"

        def write_idempotently(batch: DataFrame, batch_id: int) -> None:
            tag = f"batch-{batch_id}"
            if target.has(tag):
                batch.write.format("noop").mode("append").save()
            else:
                with snapshot_scope():
                    write_batch(batch, tag)

        for stream in self._streams(state_path):
            writer = (
                transform(stream)
                .writeStream.outputMode(mode)
                .foreachBatch(write_idempotently)
            )
            with _QUERY_START_LOCK, _temporary_conf(spark, self._state_settings()):
                query = writer.trigger(availableNow=True).start(
                    checkpointLocation=f"{state_path}/checkpoint"
                )
            query.awaitTermination()

    def _state_settings(self) -> dict[str, str]:
        """Return the state store and partition count settings for a new query. Its checkpoint persists both."""
        spark = self.warehouse.spark
        settings = (
            {}
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else dict(_ROCKSDB_STATE_STORE_CONF)
        )
        if not self.landing:
            # State partitions write files on every batch and are never coalesced, so use fewer for a small table.
            size_based_count = (
                estimate_size_bytes(self.warehouse.table(self.table))
                // _TABLE_BYTES_PER_PARTITION
            )
            num_partitions = min(
                max(size_based_count, spark.sparkContext.defaultParallelism),
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            )
            settings[_SHUFFLE_PARTITIONS_KEY] = str(num_partitions)
        return settings

    def _streams(self, state_path: str) -> Iterator[DataFrame]:
        """Yield a streaming DataFrame to run to completion each time more input is available."""
        spark = self.warehouse.spark
        table_folder = self.warehouse.folder_of(self.table)
        table = (
            self.warehouse.table(self.table)
            if self.columns
            else self.warehouse.as_stored(self.table)
        )
        rows = table.select(*self.columns or table.columns)
        landing = str(self.landing) if self.landing else None
        if (
            landing
            and table_folder
            and Folder(spark, landing).uri() == Folder(spark, table_folder).uri()
        ):
            landing = None

        tracker = IngestionTracker(rows, table_folder, state_path)
        if not self.ignores_repeats:
            tracker.refuse_overlap(landing)
        for folder in [landing] if landing else tracker.folders():
            yield _read_stream(
                spark,
                folder,
                rows.schema,
                spark.conf.get(MAX_BATCH_BYTES_KEY, str(DEFAULT_MAX_BATCH_BYTES)),
            )


def _read_stream(
    spark: SparkSession, folder: str, schema: StructType, max_batch_bytes: str
) -> DataFrame:
    # By default Spark ignores files more than a week older than the newest file it has seen.
    options = {
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": max_batch_bytes,
        **get_file_lookup_options(spark, folder),
    }
    return spark.readStream.load(folder, "parquet", schema, **options).select(
        *schema.names
    )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they are only needed until then."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
