"""Point-in-time booking state, reconstructed from the status history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, greatest, isnotnull, least

from clinicmart.defaults import AS_OF
from clinicmart.functions.columns import all_not_null
from clinicmart.functions.dates import Period, date_of, date_literal
from clinicmart.functions.text import fold_columns
from clinicmart.operators.intervals import count_spans_by_day
from clinicmart.operators.sequences import Sequences
from clinicmart.plans.bookings.common import BOOKED, get_live_bookings, with_hospital
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse

CENSUS_PERIOD = Period(date(2023, 10, 1), AS_OF)

_HISTORY_SORT_COLUMNS = ("changed_at", "history_id")


def booking_status_periods(
    spark: SparkSession, source: Source, *, output: Output = None
) -> DataFrame:
    """Collapse the history into contiguous status periods and write them to table ``booking_status_periods``."""
    warehouse = Warehouse(spark, source)
    history = warehouse.codes.decode(
        _get_timestamped_history(warehouse), status="status_code"
    )
    periods = (
        Sequences.of(
            history.select(
                "booking_id", *_HISTORY_SORT_COLUMNS, *fold_columns("status")
            ),
            ["booking_id"],
            _HISTORY_SORT_COLUMNS,
        )
        .collapse_equal(
            "status",
            "period_no",
            F.min("changed_at").alias("valid_from"),
            count("*").alias("entries"),
        )
        .following(valid_to="valid_from")
        .to_frame()
        .select(
            "booking_id",
            col("period_no").cast("int"),
            "status",
            "valid_from",
            "valid_to",
            "entries",
        )
    )
    return Store(spark, output).table("booking_status_periods").replace(periods).read()


def daily_waiting_list(
    spark: SparkSession, source: Source, *, period: Period = CENSUS_PERIOD
) -> DataFrame:
    """Count waiting bookings per hospital at the start of each day, and those created over 14 days earlier.

    A booking is waiting while its latest history entry is Booked and that entry's appointment date has not passed.
    """
    warehouse = Warehouse(spark, source)
    history = _get_timestamped_history(warehouse).select(
        "booking_id", *_HISTORY_SORT_COLUMNS, "status_code", "appointment_at"
    )
    history = (
        Sequences.of(history, ["booking_id"], _HISTORY_SORT_COLUMNS)
        .following(next_change="changed_at")
        .to_frame()
    )

    first_day = col("first_day")
    last_day = col("last_day")
    wait_intervals = (
        warehouse.codes.keep_labelled(
            history.filter(isnotnull("appointment_at")), "status_code", BOOKED
        )
        .select(
            "booking_id",
            greatest(
                date_add(date_of("changed_at"), 1), date_literal(period.start)
            ).alias("first_day"),
            least(
                date_of("next_change"),
                date_of("appointment_at"),
                date_literal(period.end),
            ).alias("last_day"),
        )
        .filter(first_day <= last_day)
    )
    # A booking's wait intervals never overlap, so even a very long history leaves few rows to join.
    wait_intervals = with_hospital(
        wait_intervals.join(get_live_bookings(warehouse), "booking_id"), warehouse.codes
    )
    long_wait_start = greatest(first_day, date_add(date_of("created_at"), 15))
    spans = {
        "waiting": (first_day, last_day),
        "waiting_over_14_days": (long_wait_start, last_day),
    }
    return count_spans_by_day(wait_intervals, ["hospital"], "census_date", **spans)


def _get_timestamped_history(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("booking_history").filter(
        all_not_null("booking_id", "changed_at")
    )
