"""Published tables partitioned by month, so updates and reports touch only the relevant partitions."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import DateType, StringType, StructField, StructType

from clinicmart.functions.columns import is_distinct_from, quoted
from clinicmart.functions.dates import month_start
from clinicmart.sources.layouts import MONTH
from clinicmart.sources.store import Part, PublishedTable

# Each write gets a Hive-style directory name, so partition discovery finds the months across all writes.
_WRITE_NAME = "rows"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

RowCountsByMonth = dict[date | None, int]


def is_partitioned_by_month(table: PublishedTable) -> bool:
    """Return whether the table exists and all of its parts are partitioned by month."""
    return table.exists() and all(part.is_divided for part in table.parts())


def read_with_month(table: PublishedTable) -> DataFrame:
    """Read a table that satisfies ``is_partitioned_by_month``, including its ``month_start`` partition column."""
    version = table.version()
    schema = StructType(
        [
            *version.schema,
            StructField(_WRITE_NAME, StringType()),
            StructField(MONTH, DateType()),
        ]
    )
    paths = [f"{table.path}/{part.folder}" for part in version.parts]
    return table.spark.read.load(paths, "parquet", schema, basePath=table.path).drop(
        _WRITE_NAME
    )


class MonthlyTable(PublishedTable):
    """A table partitioned by the month of the date column named by ``day``. Null dates get their own partition."""

    def __init__(self, spark: SparkSession, path: str, day: str):
        super().__init__(spark, path)
        self.day = day

    def write_part(self, df: DataFrame, *, note: str | None = None) -> Part:
        """Write ``df`` to a new directory, partitioned by month."""
        part = Part(f"{_WRITE_NAME}={uuid4().hex}", note)
        df.withColumn(MONTH, month_start(self.day)).write.parquet(
            f"{self.path}/{part.folder}", partitionBy=MONTH
        )
        return part

    def months(self, tag: str | None = None) -> dict[date | None, list[Part]]:
        """Return the parts of each month partition in the tagged version, or in the current version by default."""
        return self._by_month(self.version(tag).parts if self.exists() else [])

    def add(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows to their month partitions. Only partitions that receive rows are eligible for compaction."""
        if self.has(tag):
            return
        schema = self.version().schema if self.exists() else df.schema
        parts_by_month = self.months()
        aligned = df.select(*map(quoted, schema.names)).to(schema.toNullable())
        for month, new_parts in self._by_month([self.write_part(aligned)]).items():
            parts_by_month[month] = [
                *self.compact(parts_by_month.get(month, []), schema),
                *new_parts,
            ]
        self.publish(
            schema, [part for parts in parts_by_month.values() for part in parts], tag
        )

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        columns: Sequence[str],
        tag: str | None = None,
    ) -> RowCountsByMonth | None:
        """Apply a row-level ``transform`` to ``columns``, rewriting only the month partitions where values change.

        An initial pass finds the affected partitions, reading only the required columns. Return the number of
        changed rows per month, or None if ``tag`` has already been published.
        """
        if self.has(tag):
            return None
        schema = self.version().schema
        parts_by_month = self.months()
        transformed = transform(
            self.read().withColumns(
                {MONTH: month_start(self.day), "_before": struct(*columns)}
            )
        )
        changed_counts = (
            transformed.filter(is_distinct_from("_before", struct(*columns)))
            .groupBy(MONTH)
            .count()
            .collect()
        )
        stale_parts = [
            part for month, _ in changed_counts for part in parts_by_month.pop(month)
        ]
        rewritten_parts = (
            [self.write_part(transform(self.read_parts(stale_parts, schema)))]
            if stale_parts
            else []
        )
        self.publish(
            schema,
            [
                *(part for parts in parts_by_month.values() for part in parts),
                *rewritten_parts,
            ],
            tag,
        )
        return dict(changed_counts)

    def _by_month(self, parts: Sequence[Part]) -> dict[date | None, list[Part]]:
        parts_by_month = defaultdict(list)
        for part in parts:
            for folder in self.innermost_folders(part):
                value = folder.rpartition("=")[2]
                parts_by_month[
                    None if value == _NULL_PARTITION else date.fromisoformat(value)
                ].append(replace(part, folder=folder))
        return dict(parts_by_month)
