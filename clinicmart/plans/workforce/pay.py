"""Payroll checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    date_add,
    greatest,
    least,
    lit,
    struct,
    weekday,
    zeroifnull,
)

from clinicmart.functions.columns import TOTAL_TYPE, all_not_null, sums
from clinicmart.functions.dates import date_of, ceil_to_date, month_start, week_start
from clinicmart.operators.aggregates import exact_percentiles
from clinicmart.operators.effective import END, START, join_as_of
from clinicmart.operators.joins import skew_join
from clinicmart.operators.updates import delete_where
from clinicmart.plans.workforce.records import filter_by_record_type
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.sizing import materialise_for_join
from clinicmart.sources.warehouse import Source, Warehouse


def contracted_hours_check(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each employee's weekly paid hours with their contracted hours as of that week's Monday."""
    warehouse = Warehouse(spark, source)
    keys = ["employee_id", "week_start"]
    paid_rows = warehouse.table("pay_summary").filter(
        all_not_null("employee_id", "pay_date") & (col("rate") > 0)
    )
    paid_rows = delete_where(paid_rows, col("is_duplicate_time")).withColumn(
        "week_start", week_start("pay_date")
    )
    # Count distinct days with a weekday bitmask to avoid a second shuffle.
    weekday_bit = call_function("shiftleft", lit(1), weekday(date_of("pay_date")))
    weekly_totals = (
        paid_rows.distinct()
        .groupBy(*keys)
        .agg(
            zeroifnull(F.sum("net_hours")).alias("paid_hours"),
            bit_count(bit_or(weekday_bit)).alias("days"),
        )
    )

    statuses = filter_by_record_type(warehouse.table("employee_records"), "status")
    week_bounds = paid_rows.agg(
        struct(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    ).scalar()
    effective_range = (
        greatest(week_start(date_add(ceil_to_date(START), 6)), week_bounds["first"]),
        least(week_start(END), week_bounds["last"]),
    )
    return join_as_of(
        weekly_totals,
        statuses,
        ["employee_id"],
        "week_start",
        "record_id",
        effective_range,
        ["weekly_hours"],
    ).select(
        *keys,
        "paid_hours",
        col("days").cast("bigint").alias("paid_days"),
        col("weekly_hours").alias("contracted_hours"),
        (col("paid_hours") - col("weekly_hours"))
        .cast(TOTAL_TYPE)
        .alias("excess_hours"),
    )


def doubled_pay(spark: SparkSession, source: Source) -> DataFrame:
    """Calculate how much duplicate rows overstate hours and pay in each month.

    The nightly rolling reload re-appends staged rows that predate its window, and the pay table
    has no unique key to prevent duplicates.
    """
    pay = Warehouse(spark, source).table("pay_summary")
    duplicates = (
        pay.groupBy(*pay.columns)
        .agg((count("*") - 1).alias("extra_rows"))
        .filter(col("extra_rows") > 0)
    )
    return duplicates.groupBy(month_start("pay_date").alias("month_start")).agg(
        count_distinct("employee_id").alias("employees"),
        *sums("extra_rows"),
        F.sum(col("net_hours") * col("extra_rows"))
        .cast(TOTAL_TYPE)
        .alias("extra_hours"),
        F.sum(col("pay_amount") * col("extra_rows"))
        .cast(TOTAL_TYPE)
        .alias("extra_pay"),
    )


def pay_rate_outliers(
    spark: SparkSession, source: Source, *, mad_threshold: int = 5
) -> DataFrame:
    """Return pay rows whose rate is more than ``mad_threshold`` MADs from the median for the job.

    The median absolute deviation (MAD) is used because it is robust to outliers.
    Premium and ordinary pay are evaluated separately.
    """
    keys = ["job_id", "is_premium"]
    paid_rows = Warehouse(spark, source).table("pay_summary").filter(col("rate") > 0)
    abs_deviation = F.abs(col("rate") - col("median_rate")).cast("decimal(18,4)")

    rate_counts = snapshot(paid_rows.groupBy(*keys, "rate").count())
    medians = exact_percentiles(rate_counts, keys, "rate", "count", median_rate=50)
    rates_with_median = snapshot(skew_join(rate_counts, medians, keys, null_safe=True))
    rate_stats = exact_percentiles(
        rates_with_median,
        [*keys, "median_rate"],
        abs_deviation,
        "count",
        rate_spread=50,
    )
    return (
        skew_join(paid_rows, materialise_for_join(rate_stats), keys, null_safe=True)
        .filter(abs_deviation > col("rate_spread") * mad_threshold)
        .select(
            "employee_id",
            "time_entry_id",
            "pay_date",
            *keys,
            "rate",
            "median_rate",
            "rate_spread",
        )
    )
