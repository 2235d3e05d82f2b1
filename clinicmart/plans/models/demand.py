"""Booking demand forecasts per hospital."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    greatest,
    isnotnull,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from clinicmart.functions.columns import all_not_null
from clinicmart.functions.dates import date_literal, week_start
from clinicmart.functions.text import fold_columns
from clinicmart.plans.bookings.common import get_live_bookings
from clinicmart.sources.warehouse import Source, Warehouse

RECENT_WEEKS = 8
SHARE_HALF_LIFE_WEEKS = 13


def weekly_demand_forecast(
    spark: SparkSession,
    source: Source,
    *,
    first_week: date = date(2025, 8, 4),
    weeks: int = 8
) -> DataFrame:
    """Forecast weekly bookings per hospital and service, alongside the actuals for those weeks.

    A small site's recent counts are mostly noise, so the baseline is the service's recent mean pooled
    across all sites, allocated by each site's longer-term share. The forecast moves from that baseline toward
    the site's own recent mean to the extent that the difference exceeds Poisson noise.
    """
    if weeks < 1:
        raise ValueError("A forecast needs at least one week")
    warehouse = Warehouse(spark, source)
    forecast_start = date_literal(first_week - timedelta(first_week.weekday()))
    week = col("week")
    booking_count = col("count")
    weekly_counts = (
        warehouse.codes.decode(
            get_live_bookings(warehouse),
            hospital="hospital_code",
            service="service_code",
        )
        .withColumn(
            "week",
            (datediff(week_start("appointment_at"), forecast_start) / 7).cast("int"),
        )
        .filter(all_not_null("hospital", "service") & (week < weeks))
        .groupBy(*fold_columns("hospital", "service"), "week")
        .count()
    )
    series = (
        weekly_counts.groupBy("hospital", "service")
        .agg(
            (
                F.sum(when(week.between(-RECENT_WEEKS, -1), booking_count).otherwise(0))
                / RECENT_WEEKS
            ).alias("recent"),
            F.sum(
                when(week < 0, booking_count * F.pow(2.0, week / SHARE_HALF_LIFE_WEEKS))
            ).alias("weight"),
            array(
                *(
                    F.sum(when(week == offset, booking_count).otherwise(0))
                    for offset in range(weeks)
                )
            ).alias("actuals"),
        )
        .filter(isnotnull("weight"))
        .withColumn("forecast", _level())
    )
    return series.select("*", posexplode("actuals").alias("week", "actual")).select(
        "hospital",
        "service",
        date_add(forecast_start, week * 7).alias("week_start"),
        "actual",
        "forecast",
    )


def _level() -> Column:
    service_window = Window.partitionBy("service")
    share = zeroifnull(try_divide("weight", F.sum("weight").over(service_window)))
    baseline = F.sum("recent").over(service_window) * share
    residual = col("recent") - baseline
    # A Poisson count's variance equals its mean; a residual within two standard errors is ignored.
    noise_threshold = 4 * greatest(baseline, col("recent")) / RECENT_WEEKS
    return baseline + residual * greatest(
        1 - try_divide(noise_threshold, residual * residual), lit(0.0)
    )
