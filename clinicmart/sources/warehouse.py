"""Access to a job's input tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clinicmart.sources.codes import CodeBook
from clinicmart.sources.files import Folder
from clinicmart.sources.layouts import (
    PARTITION_DATE_COLUMNS,
    MONTH,
    month_partition_filter,
    in_date_range,
)
from clinicmart.sources.monthly import (
    MonthlyTable,
    is_partitioned_by_month,
    read_with_month,
)
from clinicmart.sources.schemas import SCHEMAS
from clinicmart.sources.store import PublishedTable, Store

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Overlay:
    """A source in which tables published to an output folder override the base tables.

    This lets reports read a loaded or repaired table, and lets repairs be chained.
    """

    base: "Source"
    output: str | PathLike


Source = str | PathLike | Mapping[str, DataFrame] | Overlay
"""A folder of ``<table>.parquet`` files or folders, ``catalog:<database>``, or DataFrames by table name."""


class Warehouse:
    """Read-only access to the tables of a source.

    A table's files are listed once, so all steps of a job see the same rows. The month partition column,
    if any, is a storage detail and is excluded from the table's schema.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = source
        self._stores: list[Store] = []
        self._base = source
        while isinstance(self._base, Overlay):
            self._stores.append(Store(spark, self._base.output).as_of_now())
            self._base = self._base.base
        self._opened: dict[tuple[str, str | None], DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a Spark job to infer it from file footers."""
        return _drop_month_column(self._read(name, SCHEMAS[name]), name)

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for jobs that load or rewrite it."""
        return _drop_month_column(self._read(name, None), name)

    def between(
        self, name: str, start_date: date | None, end_date: date | None = None
    ) -> DataFrame:
        """Read a table's rows within an inclusive date range; None leaves that end unbounded.

        If the table is partitioned by month, partitions outside the range are pruned.
        """
        df = self._read(name, SCHEMAS[name])
        if MONTH in df.columns:
            df = df.filter(month_partition_filter(start_date, end_date)).drop(MONTH)
        return df.filter(
            in_date_range(col(PARTITION_DATE_COLUMNS[name]), start_date, end_date)
        )

    def target_in(self, store: Store, name: str) -> PublishedTable:
        """Return the target table in ``store``, partitioned by month if the source or existing target is."""
        table = store.table(name)
        if name in PARTITION_DATE_COLUMNS and (
            MONTH in self._read(name, None).columns or is_partitioned_by_month(table)
        ):
            return MonthlyTable(self.spark, table.path, PARTITION_DATE_COLUMNS[name])
        return table

    def published(self, name: str) -> PublishedTable | None:
        """Return the overlay table that overrides the base table, if any."""
        return next(
            filter(
                PublishedTable.exists, (store.table(name) for store in self._stores)
            ),
            None,
        )

    def has_table(self, name: str) -> bool:
        """Return whether the named table exists in the source."""
        if self.published(name):
            return True
        if isinstance(self._base, Mapping):
            return name in self._base
        if folder := self.folder_of(name):
            return Folder(self.spark, folder).exists()
        return self.spark.catalog.tableExists(_qualify_table_name(self._base, name))

    def folder_of(self, name: str) -> str | None:
        """Return a table's Parquet file or folder path, or None for an overlay, catalog or DataFrame table."""
        is_folder = not isinstance(self._base, Mapping) and not str(
            self._base
        ).startswith(CATALOG_PREFIX)
        return (
            f"{self._base}/{name}.parquet"
            if is_folder and not self.published(name)
            else None
        )

    def overlaid(self, store: Store) -> "Warehouse":
        """Return a warehouse overlaid with the tables published to ``store`` so far."""
        return Warehouse(self.spark, Overlay(self._source, store.root))

    @cached_property
    def codes(self) -> CodeBook:
        """The shared code lookup table."""
        return CodeBook(self.table("lookup_codes"))

    def _read(self, name: str, schema: str | None) -> DataFrame:
        if (name, schema) not in self._opened:
            self._opened[name, schema] = self._open(name, schema)
        return self._opened[name, schema]

    def _open(self, name: str, schema: str | None) -> DataFrame:
        if table := self.published(name):
            return (
                read_with_month(table)
                if name in PARTITION_DATE_COLUMNS and is_partitioned_by_month(table)
                else table.read()
            )
        if isinstance(self._base, Mapping):
            return self._base[name]
        if folder := self.folder_of(name):
            return self.spark.read.load(folder, "parquet", schema)
        return self.spark.table(_qualify_table_name(self._base, name))


def _drop_month_column(df: DataFrame, name: str) -> DataFrame:
    return (
        df.drop(MONTH) if name in PARTITION_DATE_COLUMNS and MONTH in df.columns else df
    )


def _qualify_table_name(source: str, table: str) -> str:
    return f"{source.removeprefix(CATALOG_PREFIX)}.{table}"
