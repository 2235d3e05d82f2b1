"""A table with one row per key, whose streaming upsert cost scales with batch size rather than table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from clinicmart.operators.ranking import top_n_per_key
from clinicmart.operators.updates import delete_where
from clinicmart.sources.store import PublishedTable

MAX_CHANGE_FOLDERS = 24


class KeyedTable:
    """A merge-on-read table: changes are appended and periodically compacted, and reads keep the latest per key."""

    def __init__(
        self,
        table: PublishedTable,
        key: Sequence[str],
        max_folders: int = MAX_CHANGE_FOLDERS,
    ):
        self.table = table
        self._key = key
        self._max_folders = max_folders

    def upsert(self, rows: DataFrame, tag: str, delete: Column | None = None) -> None:
        """Upsert rows by key. Rows matching the ``delete`` condition delete their key instead."""
        changes = rows.withColumns(
            {
                "_change": lit(self.table.change_count()),
                "_deleted": lit(False) if delete is None else delete,
            }
        )
        if len(self.table.parts()) < self._max_folders:
            self.table.append(changes, tag)
        else:
            self.table.replace(
                self._newest(self.table.read().unionByName(changes)), tag
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._newest(self.table.read()).drop("_change", "_deleted")

    def _newest(self, changes: DataFrame) -> DataFrame:
        return delete_where(
            top_n_per_key(changes, self._key, [desc("_change")]), col("_deleted")
        )
