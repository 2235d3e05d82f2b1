"""Catalog registration of warehouse tables, for the library's own jobs and for plain SQL access."""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from clinicmart.defaults import AS_OF
from clinicmart.functions.dates import Period
from clinicmart.operators.updates import count_changes
from clinicmart.plans.loading.nightly import run_nightly
from clinicmart.plans.repairs.corrections import run_repair
from clinicmart.plans.workforce.leavers import LEDGER, LEDGER_SCHEMA
from clinicmart.sources.layouts import (
    BUCKET_COLUMNS,
    PARTITION_DATE_COLUMNS,
    MONTH,
    save_with_layout,
)
from clinicmart.sources.schemas import SCHEMAS
from clinicmart.sources.store import Output, Store
from clinicmart.sources.views import qualify_view_name, create_database
from clinicmart.sources.warehouse import Source, Warehouse

MAINTAINED_TABLES = ("employees", "pay_summary", "patient_activity", LEDGER)


def arrange_warehouse(
    spark: SparkSession,
    source: Source,
    *,
    database: str = "arranged",
    buckets: int = 16,
    output: Output = None,
) -> DataFrame:
    """Copy the warehouse into a new database, partitioned by month or bucketed, and count the copied rows per month.

    Jobs on ``catalog:<database>`` can then prune partitions to their period, and join bookings to their history
    and employees to their records without a shuffle. Choose ``buckets`` so that each holds about a gigabyte.
    """
    warehouse = Warehouse(spark, source)
    base_path = Store(spark, output).next_path("arranged")
    database = _resolve_database_name(database, output)
    create_database(spark, database, base_path)

    def copy_and_count(table: str) -> DataFrame:
        qualified_name = qualify_view_name(spark, f"{database}.{table}")
        save_with_layout(
            warehouse.as_stored(table),
            table,
            qualified_name,
            f"{base_path}/{table}.parquet",
            buckets,
        )
        layout = (
            "months"
            if table in PARTITION_DATE_COLUMNS
            else "buckets" if table in BUCKET_COLUMNS else "plain"
        )
        month = (
            col(MONTH)
            if table in PARTITION_DATE_COLUMNS
            else lit(None).cast("date").alias(MONTH)
        )
        counts = (
            spark.table(qualified_name)
            .groupBy(month)
            .agg(count("*").alias("row_count"))
        )
        return counts.select(
            lit(table).alias("table_name"), lit(layout).alias("layout"), "*"
        )

    return reduce(
        DataFrame.union, map(copy_and_count, filter(warehouse.has_table, SCHEMAS))
    )


def publish_warehouse_tables(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    nights: int = 2,
    database: str = "warehouse",
    output: Output = None,
) -> DataFrame:
    """Register views for the maintained tables, run the last ``nights`` nightly loads, and reconcile their changes.

    Each run loads the HR tables and runs the leaver feed, and the last also repairs the activity table. Once the views
    exist, any job that writes one of these tables to ``output`` also updates its view. The tables are queried as a
    consumer would query them: with plain SQL, in a new session. Rerunning a completed night is a no-op.
    """
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    views = register_table_views(
        warehouse, store, _resolve_database_name(database, output)
    )

    def read_views() -> dict[str, DataFrame]:
        session = spark.newSession()
        return {
            table: session.sql(f"SELECT * FROM {view}") for table, view in views.items()
        }

    run_dates = Period(as_of - timedelta(nights - 1), as_of).days()
    versions = [read_views()]
    for run_date in run_dates:
        run_nightly(warehouse, store, run_date)
        if run_date == as_of:
            run_repair(warehouse.overlaid(store), store, f"repaired-{run_date}")
        versions.append(read_views())
    # Start with an empty report so that the result is bound to the caller's session.
    reports = [spark.sql("SELECT DATE(NULL) AS run_date WHERE false")]
    for table in views:
        reports.extend(
            _reconcile(table, run_dates, [version[table] for version in versions])
        )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )


def register_table_views(
    warehouse: Warehouse, store: Store, database: str
) -> dict[str, str]:
    """Register a view per maintained table and return the view names. Tables not yet in the store are seeded first."""
    create_database(store.spark, database, store.path("_database"))
    views = {}
    empty_ledger = store.spark.createDataFrame([], LEDGER_SCHEMA).limit(0)
    for name in MAINTAINED_TABLES:
        table = warehouse.target_in(store, name)
        if not table.exists():
            table.replace(empty_ledger if name == LEDGER else warehouse.as_stored(name))
        views[name] = table.expose(f"{database}.{name}")
    return views


def _reconcile(
    table: str, run_dates: Sequence[date], versions: Sequence[DataFrame]
) -> Iterator[DataFrame]:
    """Yield a table's reconciliation rows, given its versions before the first run and after each run.

    A run that left the view pointing at the same files is not diffed. Its row count comes from the diff of the last
    preceding run that changed them, or else the first run that did. If none did, the first run's diff is used for all.
    """
    row_count = col("row_count")
    added = col("rows_added")
    removed = col("rows_removed")

    def build_report_row(run: int, diffed_run: int) -> Column:
        values = {
            "run_date": run_dates[run],
            "table_name": table,
            "column_names": ",".join(versions[run + 1].columns),
            "row_count": row_count - added + removed if run < diffed_run else row_count,
            "rows_added": added if run == diffed_run else 0,
            "rows_removed": removed if run == diffed_run else 0,
        }
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    runs = range(len(run_dates))
    changed_runs = [
        run for run in runs if not versions[run].sameSemantics(versions[run + 1])
    ] or [0]
    for diffed_run, start, end in zip(
        changed_runs, [0, *changed_runs[1:]], [*changed_runs[1:], len(run_dates)]
    ):
        rows = array(*(build_report_row(run, diffed_run) for run in runs[start:end]))
        yield count_changes(versions[diffed_run], versions[diffed_run + 1]).select(
            inline(rows)
        )


def _resolve_database_name(name: str, output: Output) -> str:
    """Add a unique suffix for trial runs (no output folder), so they cannot overwrite permanent catalog entries."""
    return name if output else f"{name}_trial_{uuid4().hex[:8]}"
