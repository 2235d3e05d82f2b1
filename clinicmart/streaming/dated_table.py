"""A growing, month-partitioned table from which each batch reads only the dates it needs."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clinicmart.functions.dates import month_start
from clinicmart.sources.files import Folder
from clinicmart.sources.store import Part, PublishedTable

_MONTH = "month"


class DatedTable(PublishedTable):
    """A published table whose parts are partitioned by month and sorted by a non-null date column.

    Reading by date prunes other months' partitions and skips row groups for other dates in the remaining ones.
    """

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        super().__init__(spark, path)
        self._day = date_column

    def read_days(self, dates: Collection[date]) -> DataFrame:
        """Read the rows for the given dates from the latest version."""
        months = {f"{_MONTH}={day.replace(day=1)}" for day in dates}
        parts = [Folder(self.spark, path) for path in self.folders()]
        folders = [
            f"{part.path}/{month}"
            for part in parts
            for month in months.intersection(part.names())
        ]
        return self.spark.read.load(folders, "parquet", self.version().schema).filter(
            col(self._day).isin(*dates)
        )

    def write_part(
        self, rows: DataFrame, *, note: str | None = None, partition_by: str = _MONTH
    ) -> Part:
        rebalanced_rows = rows.withColumn(_MONTH, month_start(self._day)).hint(
            "rebalance", _MONTH
        )
        sorted_rows = rebalanced_rows.sortWithinPartitions(_MONTH, self._day)
        return super().write_part(sorted_rows, note=note, partition_by=partition_by)

    def read_parts(self, parts: Sequence[Part], schema: StructType) -> DataFrame:
        return self.spark.read.load(
            list(map(self._folder_of, parts)),
            "parquet",
            schema,
            recursiveFileLookup=True,
        )
