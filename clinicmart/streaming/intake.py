"""Incremental ingestion of a warehouse table into a stream, so that each run reads exactly the new rows.

Spark's file source tracks files by path only, so it would ingest a rewritten or compacted table twice. The
stream therefore reads deliveries: staged copies of the rows not yet ingested, limited to the required columns.
The table may be rewritten in any way as long as it retains the rows already ingested.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from clinicmart.sources.files import Folder
from clinicmart.sources.store import PublishedTable

DELIVERIES = 3

_DELIVERED_MARKER = "handed-over"
_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"
_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    _MODIFICATION_TIME_COLUMN,
)


def get_file_lookup_options(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Return reader options that enable recursive file lookup unless the folder has Hive-style partitions."""
    return {"recursiveFileLookup": not Folder(spark, folder).last_name("*=*")}


class IngestionTracker:
    """Tracks which of a table's ``rows`` a stream has ingested. ``folder`` is their path if they are plain Parquet."""

    def __init__(self, rows: DataFrame, folder: str | None, state_path: str):
        self._spark = rows.sparkSession
        self._rows = rows
        self._folder = folder
        self._home = Folder(self._spark, state_path)
        # Staging table: the first part holds the last run's deliveries, an optional second its source file listing.
        self._waiting = PublishedTable(self._spark, f"{state_path}/waiting")
        self._delivered = f"{state_path}/landed"

    def folders(self) -> Iterator[str]:
        """Yield the stream's input folder after each delivery, and at least once.

        Raises ValueError if an ingested row has since been updated or deleted, as a stream cannot retract it.
        """
        rows, files, listing_parts = self._rows, None, []
        if self._folder:
            listing = self._spark.read.load(
                self._folder, "binaryFile", recursiveFileLookup=True
            )
            listing = listing.select(struct(*_FILE_METADATA_COLUMNS).alias("_file"))
            listing_parts.append(self._waiting.write_part(listing))
            files = self._waiting.read_parts(listing_parts, listing.schema)
            rows = self._in_files(self._read(self._folder), files)
        if self._waiting.exists():
            yield from self._deliver()
            rows = self._gained(rows, files)
        delivery_id = DELIVERIES * self._waiting.change_count() + pmod(
            xxhash64(*rows.columns), lit(DELIVERIES)
        )
        staged_part = self._waiting.write_part(
            rows.withColumn("delivery", delivery_id), partition_by="delivery"
        )
        self._waiting.publish(rows.schema, [staged_part, *listing_parts])
        yield from self._deliver()

    def refuse_overlap(self, landing: str | None) -> None:
        """Record a switch from the table to a landing folder, rejecting overlapping rows or a switch back."""
        if self._home.names(_DELIVERED_MARKER):
            if not landing:
                raise ValueError(
                    f"This stream has moved on to landing folder {self._home.read_text(_DELIVERED_MARKER)}"
                )
        elif landing:
            has_ingested = Folder(self._spark, self._delivered).exists()
            if (
                has_ingested
                and not self._read(landing)
                .intersect(self._read(self._delivered))
                .isEmpty()
            ):
                raise ValueError(
                    f"{landing} holds rows that this stream has already taken from the table"
                )
            self._home.create_text(_DELIVERED_MARKER, landing)

    def _gained(self, rows: DataFrame, files: DataFrame | None) -> DataFrame:
        """Return the rows not yet ingested. If files were only added, read just the new files."""
        listing_parts = self._waiting.parts()[1:]
        if listing_parts and files is not None:
            previous_files = self._waiting.read_parts(listing_parts, files.schema)
            if previous_files.subtract(files).isEmpty():
                new_files = files.subtract(previous_files)
                (min_mtime,) = new_files.agg(
                    unix_micros(F.min("_file.file_modification_time"))
                ).first()
                is_recent = col(_MODIFICATION_TIME_COLUMN) >= timestamp_micros(
                    lit(min_mtime).cast("bigint")
                )
                return self._in_files(
                    self._read(self._folder).filter(is_recent), new_files
                )
        ingested_rows = self._read(self._delivered)
        if not ingested_rows.exceptAll(rows).isEmpty():
            raise ValueError(
                f"Rows that {self._home.path} has taken in were changed or removed; use a new output"
            )
        return rows.exceptAll(ingested_rows)

    def _deliver(self) -> Iterator[str]:
        """Move staged deliveries to the input folder one at a time, resuming with the rest after an interruption."""
        staging_folder = Folder(self._spark, self._waiting.folders()[0])
        deliveries = staging_folder.names("delivery=*")
        for name in deliveries:
            staging_folder.move(name, f"{self._delivered}/{name}")
            yield self._delivered
        if not deliveries:
            if not Folder(self._spark, self._delivered).exists():
                self._rows.limit(0).write.parquet(f"{self._delivered}/delivery=0")
            yield self._delivered

    def _read(self, folder: str) -> DataFrame:
        rows = self._spark.read.load(
            folder,
            "parquet",
            self._rows.schema,
            **get_file_lookup_options(self._spark, folder),
        )
        return rows.select(*self._rows.columns)

    @staticmethod
    def _in_files(rows: DataFrame, files: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_file", struct(*_FILE_METADATA_COLUMNS))
            .join(files, "_file", "left_semi")
            .drop("_file")
        )
