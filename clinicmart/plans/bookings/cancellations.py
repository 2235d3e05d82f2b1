"""Reports on cancelled and missed appointments and subsequent rebookings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    try_divide,
    when,
)

from clinicmart.defaults import AS_OF
from clinicmart.functions.columns import all_not_null
from clinicmart.functions.dates import (
    date_of,
    date_literal,
    month_index,
    month_start,
    on_or_after,
)
from clinicmart.functions.text import fold_columns, contains_any, text_in
from clinicmart.operators.aggregates import distinct_folded
from clinicmart.operators.events import events_by_day, join_later_events, next_event
from clinicmart.operators.joins import skew_join
from clinicmart.plans.bookings.common import (
    CANCELLED,
    CAPACITY,
    ENTRY_REASONS,
    MISSED,
    NOT_SEEN,
    filter_provider_cancellations,
    get_live_bookings,
    with_activity,
    with_current_status,
    with_hospital,
    with_live_booking_hospital,
)
from clinicmart.plans.patients import explode_patient_numbers
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.warehouse import Source, Warehouse

_RESCHEDULED_BOOKING_COLUMNS = (
    "referral_id",
    "booking_date",
    "activity",
    "service",
    "current_status",
)


def cancelled_and_rebooked(
    spark: SparkSession, source: Source, *, since: date = date(2025, 6, 3)
) -> DataFrame:
    """Report TOP appointments that the provider moved for capacity, with the referral's later consultations.

    A consultation is any booking with "cons" in its activity. Without a later one, the row shows the
    date and status of the moved booking itself.
    """
    warehouse = Warehouse(spark, source)
    # Safe to filter early: a booking postponed from the cutoff or later, and any later booking, falls after it too.
    bookings = get_live_bookings(warehouse).filter(on_or_after("appointment_at", since))
    bookings = warehouse.codes.decode(bookings, service="service_code").filter(
        text_in("service", "TOP")
    )
    bookings = with_current_status(bookings, warehouse).withColumn(
        "booking_date", date_of("appointment_at")
    )
    bookings = snapshot(
        with_activity(bookings, warehouse.codes).select(
            "booking_id", "patient_key", *_RESCHEDULED_BOOKING_COLUMNS
        )
    )

    rescheduled = _get_capacity_reschedules(warehouse, bookings, since)
    joined = join_later_events(
        rescheduled,
        _get_consultations(warehouse, bookings),
        ["referral_id"],
        "booking_date",
        "later_date",
    )
    report = joined.select(
        "patient_id",
        "status_reason",
        "cancel_reason",
        "original_date",
        coalesce("later_date", "booking_date").alias("appointment_date"),
        "activity",
        "service",
        coalesce("later_status", "current_status").alias("outcome_status"),
    )
    return distinct_folded(report)


def _get_capacity_reschedules(
    warehouse: Warehouse, bookings: DataFrame, since: date
) -> DataFrame:
    history = warehouse.table("booking_history").filter(
        on_or_after("appointment_at", since)
    )
    cancellations = (
        filter_provider_cancellations(history, warehouse.codes)
        .filter(text_in("cancel_reason", CAPACITY))
        .select(
            "booking_id",
            *ENTRY_REASONS,
            date_of("appointment_at").alias("original_date"),
        )
    )
    rescheduled = skew_join(
        cancellations,
        bookings,
        ["booking_id"],
        where=col("original_date") < col("booking_date"),
    )
    rescheduled = explode_patient_numbers(
        rescheduled, warehouse.table("patients"), include_merged=False
    )
    return rescheduled.select(
        *ENTRY_REASONS, "original_date", "patient_id", *_RESCHEDULED_BOOKING_COLUMNS
    ).distinct()


def _get_consultations(warehouse: Warehouse, bookings: DataFrame) -> DataFrame:
    referrals = warehouse.table("referrals").select("referral_id")
    consultations = skew_join(
        bookings.filter(contains_any("activity", "cons")),
        referrals,
        ["referral_id"],
        "left_semi",
    )
    return consultations.select(
        "referral_id",
        col("booking_date").alias("later_date"),
        col("current_status").alias("later_status"),
    )


def same_day_cancellations(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and same-day provider cancellations by hospital, month and reason."""
    warehouse = Warehouse(spark, source)
    history = warehouse.table("booking_history").filter(isnotnull("appointment_at"))
    return (
        with_live_booking_hospital(
            filter_provider_cancellations(history, warehouse.codes), warehouse
        )
        .groupBy(
            "hospital",
            month_start("appointment_at").alias("month_start"),
            *fold_columns("cancel_reason"),
        )
        .agg(
            count("*").alias("cancellations"),
            count_distinct("booking_id").alias("bookings_affected"),
            count_if(date_of("changed_at") == date_of("appointment_at")).alias(
                "same_day"
            ),
        )
    )


def rebooking_delay(spark: SparkSession, source: Source) -> DataFrame:
    """For each cancelled or missed booking, find the patient's next booking that was not cancelled or missed."""
    warehouse = Warehouse(spark, source)
    keys = ["patient_key"]
    date_column = "appointment_date"
    bookings = (
        warehouse.codes.decode(get_live_bookings(warehouse), status="status_code")
        .filter(all_not_null("appointment_at", "status"))
        .withColumns(
            {
                date_column: date_of("appointment_at"),
                "lost": text_in("status", CANCELLED, MISSED, NOT_SEEN),
            }
        )
    )
    daily_events = events_by_day(
        bookings, keys, date_column, kept=when(~col("lost"), col("booking_id"))
    )
    next_bookings = daily_events.select(
        *keys, date_column, next_event("kept", keys, date_column).alias("next")
    )
    return skew_join(
        bookings.filter("lost"), next_bookings, [*keys, date_column], "left"
    ).select(
        "booking_id",
        *keys,
        date_column,
        col("next.event").alias("next_booking_id"),
        col("next.day").alias("next_date"),
        datediff("next.day", date_column).alias("delay_days"),
    )


def site_attendance_rates(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Count past bookings by status per hospital and month, with a rolling three-month non-attendance rate."""
    warehouse = Warehouse(spark, source)
    codes = warehouse.codes
    past_bookings = with_hospital(
        get_live_bookings(warehouse).filter(
            col("appointment_at") < date_literal(as_of)
        ),
        codes,
    )
    monthly_counts = (
        codes.flag_listed(
            codes.decode(past_bookings, status="status_code"),
            "attended_status",
            "status",
            "attended",
        )
        .groupBy("hospital", month_start("appointment_at").alias("month_start"))
        .agg(
            count("*").alias("bookings"),
            count_if("attended").alias("attended"),
            count_if(text_in("status", CANCELLED)).alias("cancelled"),
            count_if(text_in("status", MISSED)).alias("missed"),
        )
    )
    rolling_window = (
        Window.partitionBy("hospital")
        .orderBy(month_index("month_start"))
        .rangeBetween(-2, 0)
    )
    missed = F.sum("missed").over(rolling_window)
    attended = F.sum("attended").over(rolling_window)
    return monthly_counts.withColumn(
        "missed_rate_3m", try_divide(missed, missed + attended)
    )
