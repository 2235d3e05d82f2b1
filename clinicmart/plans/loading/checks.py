"""Data quality checks that run on staged batches without loading them."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, isnotnull, isnull, when

from clinicmart.defaults import AS_OF
from clinicmart.functions.coding import first_match
from clinicmart.functions.columns import is_distinct_from, quoted, sums
from clinicmart.functions.dates import Period, date_of, date_literal, parse_timestamp
from clinicmart.operators.conform import temporal_columns
from clinicmart.plans.loading.control import list_staged_tables
from clinicmart.sources.warehouse import Source, Warehouse


def staging_validation(
    spark: SparkSession, source: Source, *, all_listed: bool = False
) -> DataFrame:
    """Count the null and unparseable values in each date column of each staged batch, and report the date range.

    The employee and pay tables are always checked. ``all_listed`` adds the other tables in the ``load_control`` list.
    """
    warehouse = Warehouse(spark, source)

    def unpivot_date_columns(table_name: str) -> DataFrame:
        columns = [
            quoted(column)
            for column in temporal_columns(warehouse.as_stored(table_name).schema)
        ]
        staged = warehouse.as_stored("hr_staging").filter(
            col("destination") == table_name
        )
        return staged.unpivot(
            ["destination", "batch_date"], columns, "column_name", "text"
        )

    group_keys = ["destination", "batch_date", "column_name"]
    values = reduce(
        DataFrame.unionByName,
        map(unpivot_date_columns, list_staged_tables(warehouse, all_listed)),
    )
    values = values.withColumn("day", date_of(parse_timestamp("text")))
    # Grouping by the unparseable text keeps the full scan a hash aggregation; taking its min would require a sort.
    partial_stats = values.groupBy(
        *group_keys, when(isnull("day"), col("text")).alias("unreadable")
    ).agg(
        count("*").alias("row_count"),
        count_if(isnull("text")).alias("null_count"),
        F.min("day").alias("earliest"),
        F.max("day").alias("latest"),
    )
    return partial_stats.groupBy(*group_keys).agg(
        *sums("row_count", "null_count"),
        F.sum(when(isnotnull("unreadable"), col("row_count")).otherwise(0)).alias(
            "unreadable_count"
        ),
        F.min("unreadable").alias("first_unreadable"),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
    )


def pay_batch_changes(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the time entries added, removed or changed in a day's pay extract compared with the previous day's."""
    staged = Warehouse(spark, source).table("hr_staging")
    in_either_batch = Period(as_of - timedelta(1), as_of).holds("batch_date")
    is_new = col("batch_date") == date_literal(as_of)

    def sum_if(condition: Column, measure: str) -> Column:
        return F.sum(when(condition, col(measure)))

    totals = {
        "old_hours": sum_if(~is_new, "net_hours"),
        "new_hours": sum_if(is_new, "net_hours"),
        "old_amount": sum_if(~is_new, "pay_amount"),
        "new_amount": sum_if(is_new, "pay_amount"),
    }
    is_changed = is_distinct_from(
        totals["old_hours"], totals["new_hours"]
    ) | is_distinct_from(totals["old_amount"], totals["new_amount"])
    change_type = first_match(
        [(every(is_new), "added"), (every(~is_new), "removed"), (is_changed, "changed")]
    )
    return (
        staged.filter(
            (col("destination") == "pay_summary")
            & in_either_batch
            & isnotnull("time_entry_id")
        )
        .distinct()
        .groupBy("time_entry_id")
        .agg(
            change_type.alias("change_type"),
            *(value.alias(name) for name, value in totals.items()),
        )
        .filter(isnotnull("change_type"))
    )
