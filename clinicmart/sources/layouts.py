"""Partitioning and bucketing layouts that reduce scans and shuffles of large tables.

A *month-partitioned* table has an extra partition column, ``month_start``, which must hold the row's date truncated
to the month, or null. A *bucketed* table is a catalog table that is hashed into buckets by a join key. Both layouts
are optional and do not affect results.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, lit, pmod

from clinicmart.functions.columns import all_of
from clinicmart.functions.dates import date_of, date_literal, month_start

MONTH = "month_start"

PARTITION_DATE_COLUMNS = {
    "patient_activity": "activity_date",
    "pay_summary": "pay_date",
    "internal_requests": "recorded_at",
}
BUCKET_COLUMNS = {
    "bookings": "booking_id",
    "booking_history": "booking_id",
    "employees": "employee_id",
    "employee_records": "employee_id",
}


def in_date_range(column: Column, start: date | None, end: date | None) -> Column:
    """Build an inclusive date range predicate on a date or timestamp that supports pushdown. None is unbounded."""
    lower_bound = [column >= date_literal(start)] if start else []
    upper_bound = [column < date_add(date_literal(end), 1)] if end else []
    return all_of([column.isNotNull(), *lower_bound, *upper_bound])


def month_partition_filter(start: date | None, end: date | None) -> Column:
    """Build the ``month_start`` predicate implied by ``in_date_range``, to enable partition pruning."""
    return in_date_range(date_of(MONTH), start and start.replace(day=1), end)


def save_with_layout(
    df: DataFrame, table: str, catalog_name: str, path: str, num_buckets: int
) -> None:
    """Write a warehouse table to a new path in its configured layout and register it as a new catalog table."""
    if table in PARTITION_DATE_COLUMNS:
        writer = (
            df.withColumn(MONTH, month_start(PARTITION_DATE_COLUMNS[table]))
            .hint("rebalance", MONTH)
            .write.partitionBy(MONTH)
        )
    elif table in BUCKET_COLUMNS:
        # Rebalancing limits the files per bucket while still letting multiple tasks write a skewed bucket.
        bucket_col = BUCKET_COLUMNS[table]
        rebalanced = df.withColumn(
            "_bucket", pmod(F.hash(bucket_col), lit(num_buckets))
        ).hint("rebalance", "_bucket")
        writer = (
            rebalanced.drop("_bucket")
            .write.bucketBy(num_buckets, bucket_col)
            .sortBy(bucket_col)
        )
    else:
        writer = df.write
    writer.saveAsTable(catalog_name, "parquet", path=path)
