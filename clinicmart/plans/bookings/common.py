"""Shared transformations for the booking jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull

from clinicmart.functions.text import fold, text_in
from clinicmart.operators.joins import lookup_by_foreign_key, skew_join
from clinicmart.sources.codes import CodeBook
from clinicmart.sources.warehouse import Warehouse

# Labels for booking statuses and cancellation reasons.
BOOKED = "Booked"
CANCELLED = "Cancelled"
MISSED = "DNA"
NOT_SEEN = "Not Seen"
PROVIDER_CANCELLED = "Provider Cancelled"
CAPACITY = "Capacity Management"

# Statuses that reports derive from the outcome; neither exists in the booking system.
DID_NOT_PROCEED, DEFERRED = "DNP", "Deferred"

ENTRY_REASONS = {
    "status_reason": "status_reason_code",
    "cancel_reason": "cancel_reason_code",
}


def get_live_bookings(warehouse: Warehouse) -> DataFrame:
    """Return the bookings that were never marked as recorded in error."""
    return warehouse.table("bookings").filter(isnull("rie"))


def with_activity(bookings: DataFrame, codes: CodeBook) -> DataFrame:
    """Add ``activity``: the appointment type, falling back to the planned procedure for theatre bookings."""
    decoded = codes.decode(bookings, activity="activity_code", planned="procedure_code")
    return decoded.withColumn("activity", coalesce("activity", "planned")).drop(
        "planned"
    )


def with_hospital(bookings: DataFrame, codes: CodeBook) -> DataFrame:
    """Add ``hospital``, normalised for use as a grouping key."""
    return codes.decode(bookings, hospital="hospital_code").withColumn(
        "hospital", fold("hospital")
    )


def with_current_status(bookings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``current_status``: the status of the history entry referenced by ``current_history_id``."""
    history = warehouse.table("booking_history")
    joined = lookup_by_foreign_key(
        bookings,
        "current_history_id",
        history,
        "history_id",
        current_code="status_code",
    )
    return warehouse.codes.decode(joined, current_status="current_code").drop(
        "current_code"
    )


def filter_provider_cancellations(history: DataFrame, codes: CodeBook) -> DataFrame:
    """Return the history entries for provider-initiated cancellations, with their reasons decoded."""
    cancellations = codes.keep_labelled(history, "status_code", CANCELLED)
    return codes.decode(cancellations, **ENTRY_REASONS).filter(
        text_in("status_reason", PROVIDER_CANCELLED)
    )


def with_live_booking_hospital(history: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Filter history entries to live bookings and add each booking's normalised ``hospital``."""
    booking_hospitals = get_live_bookings(warehouse).select(
        "booking_id", "hospital_code"
    )
    return with_hospital(
        skew_join(history, booking_hospitals, ["booking_id"]), warehouse.codes
    )
