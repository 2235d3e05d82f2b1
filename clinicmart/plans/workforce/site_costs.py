"""Monthly staff costs compared with income for each site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    try_divide,
    when,
    zeroifnull,
)

from clinicmart.functions.columns import TOTAL_TYPE, sums
from clinicmart.functions.dates import Period, date_of, month_start
from clinicmart.functions.text import fold, fold_columns, is_yes
from clinicmart.operators.effective import day_spans
from clinicmart.operators.intervals import interval_join
from clinicmart.operators.timelines import FIRST_DAY, LAST_DAY, overlay_spans
from clinicmart.plans.activity.facts import deduplicate_activity
from clinicmart.plans.workforce.history import HEADCOUNT_PERIOD
from clinicmart.plans.workforce.records import get_primary_assignments
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.warehouse import Source, Warehouse

_SITE_MONTH_KEYS = ("month_start", "site")


def site_pay_vs_income(
    spark: SparkSession, source: Source, *, period: Period = HEADCOUNT_PERIOD
) -> DataFrame:
    """Compare staff count, paid hours and pay with attended activity and chargeable income by site and month.

    Pay is attributed to the site of the employee's primary assignment on the pay date. If assignments overlap, the
    latest is used; if there is none, the site is null. Activity is deduplicated, but pay is not, because each
    repeated pay row is a separate payment.
    """
    warehouse = Warehouse(spark, source)
    pay_and_income = _aggregate_pay_by_site(warehouse, period).unionByName(
        _aggregate_income_by_site(warehouse, period), allowMissingColumns=True
    )
    metric_types = {
        "staff": "bigint",
        "paid_hours": TOTAL_TYPE,
        "pay_amount": TOTAL_TYPE,
        "activities": "bigint",
        "income": TOTAL_TYPE,
    }
    totals = pay_and_income.groupBy(*_SITE_MONTH_KEYS).agg(
        *(
            zeroifnull(F.sum(name)).cast(metric_types[name]).alias(name)
            for name in metric_types
        )
    )
    return totals.withColumn(
        "pay_share", try_divide(col("pay_amount").cast("double"), "income")
    )


def _aggregate_pay_by_site(warehouse: Warehouse, period: Period) -> DataFrame:
    join_keys = ["employee_id"]
    assignments = get_primary_assignments(warehouse.table("employee_records"))
    # Resolve overlapping assignments first, so each pay date matches at most one site per employee.
    site_intervals = snapshot(
        overlay_spans(
            [
                day_spans(
                    assignments, "record_id", period, *join_keys, *fold_columns("site")
                )
            ],
            join_keys,
        )
    )
    pay = warehouse.between("pay_summary", period.start, period.end)
    daily_pay = snapshot(
        pay.groupBy(*join_keys, date_of("pay_date").alias("day")).agg(
            *sums("net_hours", "pay_amount")
        )
    )
    return (
        interval_join(
            daily_pay, site_intervals, join_keys, "day", FIRST_DAY, LAST_DAY, "left"
        )
        .groupBy(month_start("day").alias("month_start"), "site")
        .agg(
            count_distinct(*join_keys).alias("staff"),
            F.sum("net_hours").alias("paid_hours"),
            *sums("pay_amount")
        )
    )


def _aggregate_income_by_site(warehouse: Warehouse, period: Period) -> DataFrame:
    attended = warehouse.between("patient_activity", period.start, period.end).filter(
        is_yes("attended_flag")
    )
    deduplicated = deduplicate_activity(
        attended,
        month_start("activity_date").alias("month_start"),
        fold("hospital").alias("site"),
        when(is_yes("chargeable_flag"), col("total_fee")).alias("income"),
    )
    return deduplicated.groupBy(*_SITE_MONTH_KEYS).agg(
        count("*").alias("activities"), *sums("income")
    )
