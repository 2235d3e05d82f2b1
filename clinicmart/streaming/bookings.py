"""Streaming jobs over the booking status log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, window

from clinicmart.functions.dates import date_of
from clinicmart.functions.text import text_in
from clinicmart.operators.loads import upsert_totals
from clinicmart.plans.bookings.common import (
    CANCELLED,
    CAPACITY,
    filter_provider_cancellations,
    get_live_bookings,
    with_hospital,
)
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse
from clinicmart.streaming.keyed_table import KeyedTable
from clinicmart.streaming.runner import StreamSource
from clinicmart.streaming.static_side import StaticLookup


def stream_booking_status(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    output: Output = None
) -> DataFrame:
    """Maintain each booking's latest entry, entry count and cancellation count in table ``booking_status``.

    Entries are ordered by ``changed_at``, so a late-arriving older entry is counted but does not change the status.
    """
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    booking_status = KeyedTable(store.table("booking_status"), ["booking_id"])

    def get_latest_entries(history: DataFrame) -> DataFrame:
        return (
            warehouse.codes.decode(
                history.filter(isnotnull("booking_id")), status="status_code"
            )
            .groupBy("booking_id")
            .agg(
                F.max(
                    struct("changed_at", "history_id", "status", "appointment_at")
                ).alias("latest"),
                count("*").alias("entries"),
                count_if(text_in("status", CANCELLED)).alias("cancellations"),
            )
            .select("*", "latest.*")
            .select(
                "booking_id",
                "history_id",
                "status",
                "changed_at",
                "appointment_at",
                "entries",
                "cancellations",
            )
        )

    columns = [
        "history_id",
        "booking_id",
        "appointment_at",
        "changed_at",
        "status_code",
    ]
    stream = StreamSource(warehouse, "booking_history", landing, columns)
    stream.process(
        get_latest_entries, booking_status.table, booking_status.upsert, mode="update"
    )
    return booking_status.read()


def stream_cancellation_alerts(
    spark: SparkSession,
    source: Source,
    *,
    threshold: int = 3,
    landing: str | None = None,
    output: Output = None
) -> DataFrame:
    """Return the sliding seven-day windows in which a hospital's provider cancellations reach ``threshold``.

    Table ``weekly_cancellations`` stores counts for all windows, since late data can push any of them
    over the threshold. It is also the job's only state.
    """
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    counts_table = store.table("weekly_cancellations")

    def get_cancellations(history: DataFrame) -> DataFrame:
        return filter_provider_cancellations(history, warehouse.codes).select(
            "booking_id", "changed_at", "cancel_reason"
        )

    def upsert_counts(cancellations: DataFrame, tag: str) -> None:
        counts = (
            with_hospital(lookup.join(cancellations), warehouse.codes)
            .groupBy(window("changed_at", "7 days", "1 day"), "hospital")
            .agg(
                count("*").alias("cancellations"),
                count_if(text_in("cancel_reason", CAPACITY)).alias("for_capacity"),
            )
            .select(
                date_of("window.start").alias("window_start"),
                "hospital",
                "cancellations",
                "for_capacity",
            )
        )
        upsert_totals(counts, counts_table, ["window_start", "hospital"], tag)

    columns = [
        "history_id",
        "booking_id",
        "changed_at",
        "status_code",
        "status_reason_code",
        "cancel_reason_code",
    ]
    with StaticLookup(
        get_live_bookings(warehouse).select("booking_id", "hospital_code"), "booking_id"
    ) as lookup:
        StreamSource(warehouse, "booking_history", landing, columns).process(
            get_cancellations, counts_table, upsert_counts
        )
    return counts_table.read().filter(col("cancellations") >= threshold)
