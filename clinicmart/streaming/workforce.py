"""Streaming jobs for HR system data."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.types import DateType, StructField, StructType

from clinicmart.defaults import AS_OF
from clinicmart.functions.coding import first_match
from clinicmart.operators.conform import conform_to_schema, has_unparseable_date
from clinicmart.operators.loads import record_new_rows
from clinicmart.plans.loading.control import list_staged_tables
from clinicmart.plans.workforce.leavers import get_upcoming_terminations
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse
from clinicmart.streaming.runner import StreamSource
from clinicmart.streaming.static_side import StaticLookup

ACCEPTED = "accepted"
UNREADABLE = "unreadable"
UNKNOWN_DESTINATION = "unknown_destination"


def stream_leaver_notices(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    landing: str | None = None,
    output: Output = None,
) -> DataFrame:
    """Write one notice to ``leaver_notices`` per employee leaving within a week, as termination records arrive.

    Each batch is deduplicated against the existing notices, so that table is the job's only state.
    """
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    notices = store.table("leaver_notices")

    def select_upcoming_leavers(records_df: DataFrame) -> DataFrame:
        return get_upcoming_terminations(records_df, as_of).select("employee_id")

    def write_notices(leavers_df: DataFrame, batch_tag: str) -> None:
        record_new_rows(
            employee_lookup.join(leavers_df.distinct()),
            notices,
            ["employee_id"],
            batch_tag,
        )

    names_df = warehouse.table("employees").select(
        "employee_id", "display_name", col("login_name").alias("e_mail")
    )
    columns = [
        "employee_id",
        "record_type",
        "effective_start",
        "effective_end",
        "status_name",
        "group_name",
    ]
    record_stream = StreamSource(
        warehouse, "employee_records", landing, columns, ignores_repeats=True
    )
    with StaticLookup(names_df, "employee_id") as employee_lookup:
        record_stream.process(select_upcoming_leavers, notices, write_notices)
    return notices.read()


def stream_staging_ingest(
    spark: SparkSession,
    source: Source,
    *,
    all_listed: bool = False,
    landing: str | None = None,
    output: Output = None,
) -> DataFrame:
    """Route staged rows to typed ``<table>_landing`` tables, or unchanged to ``staging_quarantine`` with a reason.

    The employee and pay tables are valid destinations; ``all_listed`` adds the rest of the ``load_control`` list.
    Returns counts of stored rows and distinct employees by destination, batch date and route.
    """
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    schemas = {
        name: warehouse.as_stored(name).schema
        for name in list_staged_tables(warehouse, all_listed)
    }
    landing_tables = {name: store.table(f"{name}_landing") for name in schemas}
    quarantine = store.table("staging_quarantine")

    destination = col("destination")
    is_accepted = col("route") == ACCEPTED

    def with_route(staged_df: DataFrame) -> DataFrame:
        routing_rules = [
            (
                destination == name,
                when(has_unparseable_date(schema), UNREADABLE).otherwise(ACCEPTED),
            )
            for name, schema in schemas.items()
        ]
        return staged_df.withColumn(
            "route", first_match(routing_rules, UNKNOWN_DESTINATION)
        )

    def write_batch(staged_df: DataFrame, batch_tag: str) -> None:
        for name, table in landing_tables.items():
            schema = StructType([StructField("batch_date", DateType()), *schemas[name]])
            table.append(
                conform_to_schema(
                    staged_df.filter(is_accepted & (destination == name)), schema
                ),
                batch_tag,
            )
        quarantine.append(staged_df.filter(~is_accepted), batch_tag)

    StreamSource(warehouse, "hr_staging", landing).process(
        with_route, quarantine, write_batch
    )
    group_keys = ["destination", "batch_date", "route"]
    landing_dfs = [
        table.read().withColumns({"destination": lit(name), "route": lit(ACCEPTED)})
        for name, table in landing_tables.items()
    ]
    return (
        reduce(
            DataFrame.union,
            (
                df.select(*group_keys, "employee_id")
                for df in (*landing_dfs, quarantine.read())
            ),
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct("employee_id").alias("employees_seen"),
        )
    )
