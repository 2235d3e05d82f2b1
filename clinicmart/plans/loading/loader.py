"""Loading of a single staged batch into its target table."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from clinicmart.functions.columns import quoted
from clinicmart.functions.dates import date_literal, on_or_after
from clinicmart.operators.conform import (
    conform_to_schema,
    has_unparseable_date,
    require_columns,
)
from clinicmart.operators.loads import parts_before
from clinicmart.plans.loading.control import read_dedicated_staging
from clinicmart.sources.store import Store
from clinicmart.sources.warehouse import Warehouse

# The date column that defines each table's rolling reload window.
ROLLING_DATE_COLUMNS = {"pay_summary": "pay_date"}


class TableLoader:
    """Loads a table into a store. The warehouse copy provides the initial state and is never modified.

    A batch is the entire ``stage_<name>`` table if it exists, and otherwise the rows for this table
    and batch date in the shared ``hr_staging`` table.

    With ``window_days``, a load overwrites all rows from that many days before the batch date onward;
    without it, the load is a full refresh. Loads are tagged with their batch date, which makes them idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        store: Store,
        name: str,
        window_days: int | None = None,
    ):
        self.name = name
        self.window_days = window_days
        self.table = warehouse.target_in(store, name)
        self.quarantine = store.table(f"{name}_quarantine")
        self._initial = warehouse.as_stored(name)
        dedicated_staging = read_dedicated_staging(warehouse, name)
        self._shares_staging = dedicated_staging is None
        self._staged = (
            warehouse.as_stored("hr_staging").filter(col("destination") == name)
            if dedicated_staging is None
            else dedicated_staging
        )
        require_columns(self._staged, self._initial.schema)

    @property
    def mode(self) -> str:
        """The load mode: ``full`` or ``rolling``."""
        return "full" if self.window_days is None else "rolling"

    def applied_batches(self) -> list[date]:
        """Return the dates of the batches already loaded, oldest first."""
        return [date.fromisoformat(tag) for tag in self.table.tags()]

    def pending_batches(self) -> list[date]:
        """Return the dates of the staged batches not yet loaded, oldest first. There is at most one batch per night.

        Batches superseded by a newer load are included, so that ``load`` rejects them and they are not silently missed.
        """
        if not self._shares_staging:
            raise ValueError(
                f"The staging table of {self.name} keeps no earlier batches to catch up on"
            )
        staged_dates = {
            batch_date
            for (batch_date,) in self._staged.select("batch_date").distinct().collect()
        }
        return sorted(staged_dates.difference(self.applied_batches()))

    def load(self, batch_date: date, *, window_only: bool = False) -> None:
        """Atomically delete the rows that the batch replaces and insert all of its valid rows.

        Unless ``window_only`` is set, staged rows outside the window are inserted too and may duplicate
        retained rows. Rows with an unparseable date are quarantined unchanged.
        """
        tag = batch_date.isoformat()
        schema = self._initial.schema
        applied_dates = self.applied_batches()
        if batch_date in applied_dates:
            return
        if applied_dates and batch_date < applied_dates[-1]:
            raise ValueError(
                f"Batch {batch_date} would undo batch {applied_dates[-1]} of {self.name}"
            )

        batch = self._staged
        if self._shares_staging:
            batch = batch.filter(col("batch_date") == date_literal(batch_date))
        is_invalid = has_unparseable_date(schema)
        self._reject(batch.filter(is_invalid), tag)
        valid_df = conform_to_schema(batch.filter(~is_invalid), schema)
        retained_parts = []
        if cutoff := self._cutoff(batch_date):
            retained_parts = parts_before(
                self.table, self._initial, ROLLING_DATE_COLUMNS[self.name], cutoff
            )
            if window_only:
                valid_df = valid_df.filter(
                    on_or_after(ROLLING_DATE_COLUMNS[self.name], cutoff)
                )
        self.table.publish(
            schema, [*retained_parts, self.table.write_part(valid_df)], tag
        )

    def report(self, batch_date: date) -> DataFrame:
        """Return a one-row reconciliation of a completed load, with row counts taken from the stored tables."""
        tag = batch_date.isoformat()
        tags = self.table.tags()
        tag_index = tags.index(tag)
        cutoff = self._cutoff(batch_date)
        before_df = self.table.read(tags[tag_index - 1]) if tag_index else self._initial
        metric_dfs = {
            "rows_before": before_df,
            "rows_deleted": (
                before_df.filter(on_or_after(ROLLING_DATE_COLUMNS[self.name], cutoff))
                if cutoff
                else before_df
            ),
            "rows_loaded": self.table.appended_by(tag),
            "rows_rejected": self.quarantine.appended_by(tag),
            "rows_after": self.table.read(tag),
        }
        labelled_df = reduce(
            DataFrame.union,
            (df.select(lit(name).alias("count")) for name, df in metric_dfs.items()),
        )
        return labelled_df.agg(
            lit(self.name).alias("table_name"),
            lit(self.mode).alias("load_mode"),
            *(count_if(col("count") == name).alias(name) for name in metric_dfs),
        )

    def profile(self, batch_date: date) -> DataFrame:
        """Profile the table written by a completed load: one row per column, with its data type and null count."""
        tag = batch_date.isoformat()
        rejected_count = self.quarantine.appended_by(tag).agg(count("*")).scalar()
        return profile_columns(self.name, self.table.read(tag)).withColumn(
            "rows_rejected", rejected_count
        )

    def _reject(self, df: DataFrame, tag: str) -> None:
        """Append rows to the quarantine table, merging the old and new schemas if the staging columns have changed."""
        if self.quarantine.exists() and set(df.columns) != set(
            self.quarantine.version().schema.names
        ):
            df = (
                self.quarantine.read()
                .limit(0)
                .unionByName(df, allowMissingColumns=True)
            )
            self.quarantine.publish(df.schema, self.quarantine.parts())
        self.quarantine.append(df, tag)

    def _cutoff(self, batch_date: date) -> date | None:
        return (
            None
            if self.window_days is None
            else batch_date - timedelta(self.window_days)
        )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per column of a table, with its position, data type, row count and null count."""
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(dtype).alias("column_type"),
            count("*").alias("row_count"),
            count_if(quoted(name).isNull()).alias("null_count"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
