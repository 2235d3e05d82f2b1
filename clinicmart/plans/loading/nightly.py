"""Nightly load jobs. Each can be interrupted at any point and safely restarted with the same output folder."""

import logging
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from clinicmart.defaults import AS_OF
from clinicmart.functions.columns import sums
from clinicmart.functions.dates import date_of
from clinicmart.plans.loading.control import get_load_modes, read_dedicated_staging
from clinicmart.plans.loading.loader import (
    ROLLING_DATE_COLUMNS,
    TableLoader,
    profile_columns,
)
from clinicmart.plans.workforce.leavers import LEDGER, run_leaver_feed
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse

RELOAD_DAYS = 100

_REPORT_SCHEMA = """
    table_name string, load_mode string,
    rows_before bigint, rows_deleted bigint, rows_loaded bigint, rows_rejected bigint, rows_after bigint
"""
_PROFILE_SCHEMA = """
    table_name string, column_name string, column_position int, column_type string,
    row_count bigint, null_count bigint, rows_rejected bigint
"""

_log = logging.getLogger(__name__)


def load_staged_tables(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, output: Output = None
) -> DataFrame:
    """Load a day's batch into each table in the ``load_control`` list, and reconcile the row counts.

    The list maps each table to a ``full`` or ``rolling`` load mode. Nothing is written if staging is missing a
    column of any target table.
    """
    loaders = run_staged_load(Warehouse(spark, source), Store(spark, output), as_of)
    reports = [loader.report(as_of) for loader in loaders]
    return reduce(
        DataFrame.unionByName, reports or [spark.createDataFrame([], _REPORT_SCHEMA)]
    )


def onboard_staged_table(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, output: Output = None
) -> DataFrame:
    """Run the staged load and profile every column written, to validate a newly configured table.

    A table is included in the load once it exists in the source, even if empty, and appears in ``load_control``.
    """
    loaders = run_staged_load(Warehouse(spark, source), Store(spark, output), as_of)
    profiles = [loader.profile(as_of) for loader in loaders]
    return reduce(
        DataFrame.unionByName, profiles or [spark.createDataFrame([], _PROFILE_SCHEMA)]
    )


def load_own_staging_tables(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, output: Output = None
) -> DataFrame:
    """Load each table in ``load_control`` from its dedicated ``stage_<name>`` table, and profile every stored column.

    A target with no staging table is left unchanged and reported as ``skipped``, whereas an empty staging table
    still deletes target rows. Columns are matched by name, so target schemas can differ and evolve independently.
    """
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    modes = get_load_modes(warehouse)
    staged_modes = {
        name: mode
        for name, mode in modes.items()
        if read_dedicated_staging(warehouse, name) is not None
    }
    loaders = run_staged_load(warehouse, store, as_of, staged_modes)
    profiles = [
        loader.profile(as_of).withColumn("load_mode", lit(loader.mode))
        for loader in loaders
    ]
    for name in sorted(modes.keys() - staged_modes.keys()):
        _log.warning("There is no table stage_%s, so %s is left as it is", name, name)
        skipped_profile = profile_columns(
            name, warehouse.overlaid(store).as_stored(name)
        )
        profiles.append(
            skipped_profile.withColumns(
                {"rows_rejected": lit(0), "load_mode": lit("skipped")}
            )
        )
    empty_df = spark.createDataFrame([], f"{_PROFILE_SCHEMA}, load_mode string").limit(
        0
    )
    return reduce(DataFrame.unionByName, profiles, empty_df).select(
        "table_name",
        "column_name",
        "column_type",
        "load_mode",
        "row_count",
        "null_count",
        "rows_rejected",
    )


def employee_full_refresh(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, output: Output = None
) -> DataFrame:
    """Overwrite the employee table with a day's staged snapshot, and return the updated table."""
    loader = TableLoader(Warehouse(spark, source), Store(spark, output), "employees")
    loader.load(as_of)
    return loader.table.read()


def pay_rolling_reload(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    window_days: int = RELOAD_DAYS,
    window_only: bool = False,
    output: Output = None,
) -> DataFrame:
    """Overwrite the pay table's rolling window with a day's extract, and return the updated table.

    The table has no primary key, so this is how updates and deletes are applied. The whole extract is inserted,
    including rows dated before the window, unless ``window_only`` is set.
    """
    loader = TableLoader(
        Warehouse(spark, source), Store(spark, output), "pay_summary", window_days
    )
    loader.load(as_of, window_only=window_only)
    return loader.table.read()


def pay_reload_catch_up(
    spark: SparkSession,
    source: Source,
    *,
    batches_per_run: int = 1,
    output: Output = None,
) -> DataFrame:
    """Backfill all missed pay batches in date order, and return daily totals of the resulting table.

    Batches are applied in short runs, each resuming from the progress recorded in the stored table.
    The job fails if a pending batch is older than one already loaded, as applying it would undo the newer load.
    """
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    while run_pay_catch_up(warehouse, store, batches_per_run):
        continue
    pay = warehouse.overlaid(store).table("pay_summary")
    return pay.groupBy(date_of("pay_date").alias("pay_day")).agg(
        count("*").alias("row_count"), *sums("net_hours", "pay_amount")
    )


def workforce_nightly_run(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, output: Output = None
) -> DataFrame:
    """Load the HR tables, run the leaver feed on them, and return the employees in the leaver ledger.

    The first run stops after the load. The second detects from the store alone that the load is complete
    and continues with the feed, so failure recovery uses the same code path as a normal nightly run.
    """
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    run_nightly(warehouse, store, as_of, load_only=True)
    run_nightly(warehouse, store, as_of)
    return (
        store.table(LEDGER)
        .read()
        .select("employee_id", "first_name", "last_name", "leaver_date")
        .distinct()
    )


def run_staged_load(
    warehouse: Warehouse,
    store: Store,
    as_of: date,
    modes: Mapping[str, str] | None = None,
) -> list[TableLoader]:
    """Load the day's batch where not yet applied, and return all loaders. ``modes`` defaults to the control list."""
    loaders = [
        TableLoader(
            warehouse,
            store,
            name,
            RELOAD_DAYS if mode == "rolling" and name in ROLLING_DATE_COLUMNS else None,
        )
        for name, mode in (
            get_load_modes(warehouse) if modes is None else modes
        ).items()
    ]
    for loader in loaders:
        loader.load(as_of)
    return loaders


def run_pay_catch_up(
    warehouse: Warehouse, store: Store, max_batches: int | None = None
) -> list[date]:
    """Apply the oldest pending pay batches, and return those that are still pending."""
    if max_batches is not None and max_batches < 1:
        raise ValueError("A run must be allowed at least one batch")
    loader = TableLoader(warehouse, store, "pay_summary", RELOAD_DAYS)
    pending = loader.pending_batches()
    batches_to_load = pending[:max_batches]
    for batch_date in batches_to_load:
        loader.load(batch_date)
    return pending[len(batches_to_load) :]


def run_nightly(
    warehouse: Warehouse, store: Store, as_of: date, *, load_only: bool = False
) -> None:
    """Run the nightly stages that have not completed yet. The leaver feed does not run if the load fails."""
    run_staged_load(warehouse, store, as_of)
    if not load_only:
        run_leaver_feed(warehouse.overlaid(store), store, as_of)
