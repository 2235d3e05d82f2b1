"""Bookings flattened to one decoded row per status history entry."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    lit,
    posexplode_outer,
    zeroifnull,
)

from clinicmart.functions.coding import first_match, yes_no_flag
from clinicmart.functions.dates import Period, date_of
from clinicmart.functions.text import contains_any, split_outcome, text_in
from clinicmart.operators.hot_keys import HotKeys
from clinicmart.operators.joins import expand_children, lookup_by_foreign_key, skew_join
from clinicmart.operators.sequences import Sequences
from clinicmart.plans.bookings.common import (
    DEFERRED,
    DID_NOT_PROCEED,
    ENTRY_REASONS,
    MISSED,
    NOT_SEEN,
    get_live_bookings,
    with_activity,
    with_current_status,
)
from clinicmart.plans.patients import patient_numbers, explode_patient_numbers
from clinicmart.sources.codes import CodeBook
from clinicmart.sources.warehouse import Source, Warehouse

COUNSELLING_ACTIVITIES = ("Counselling Pre-Treatment", "Counselling Post Treatment")
COUNSELLING_PERIOD = Period(date(2025, 5, 3), date(2025, 6, 6))

_RESOLVED_COLUMNS = ("appointment_status", "appointment_outcome", "outcome_reason")


def booking_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve the status, outcome and reason of each history entry of each live booking.

    A deferral recorded at discharge takes precedence, followed by the booking's outcome and then the
    entry's reasons. A booking without history appears once.
    """
    warehouse = Warehouse(spark, source)
    history = warehouse.table("booking_history").select(
        "booking_id", "history_id", *ENTRY_REASONS.values()
    )
    flattened = expand_children(get_live_bookings(warehouse), history, ["booking_id"])
    return _resolve_status(flattened, warehouse.codes).select(
        "booking_id", "history_id", *_RESOLVED_COLUMNS
    )


def booking_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten live bookings into decoded activity rows, each with a unique key.

    There is one row per history entry, patient number and performed procedure. The key concatenates
    the row number within the booking, a source type code and the booking id.
    """
    warehouse = Warehouse(spark, source)
    history = warehouse.table("booking_history").filter(isnotnull("booking_id"))
    history = history.select(
        "booking_id",
        "history_id",
        date_of("appointment_at").alias("original_date"),
        col("status_code").alias("history_code"),
        *ENTRY_REASONS.values(),
    )
    hot_keys = HotKeys.find(["booking_id"], history)
    history = (
        Sequences.of(history, ["booking_id"], ["history_id"], hot_keys)
        .number_rows("row_number")
        .to_frame()
    )

    patients = warehouse.table("patients").withColumn(
        "numbers", patient_numbers(include_merged=False)
    )
    bookings = with_current_status(get_live_bookings(warehouse), warehouse)
    bookings = lookup_by_foreign_key(
        bookings, "patient_key", patients, "patient_key", numbers="numbers"
    )
    referral_columns = {"referral": "referral_id", "referred": "referred_at"}
    bookings = lookup_by_foreign_key(
        bookings,
        "referral_id",
        warehouse.table("referrals"),
        "referral_id",
        **referral_columns,
    )

    # Decode after the joins to avoid shuffling the labels.
    flattened = _resolve_status(
        expand_children(bookings, history, ["booking_id"], hot_keys), warehouse.codes
    )
    flattened = warehouse.codes.decode(
        with_activity(flattened, warehouse.codes),
        hospital="hospital_code",
        service="service_code",
        anaesthetic="anaesthetic_code",
        history_status="history_code",
    )
    array_columns = {
        "patient_id": "numbers",
        "outpatient": "outpatient_procedures",
        "inpatient": "inpatient_procedures",
    }
    flattened = _explode_numbered(
        flattened.fillna(1, ["row_number"]), "row_number", array_columns
    )
    return flattened.select(
        concat("row_number", _choose_by_source("OPP", "IPP", "OP"), "booking_id").alias(
            "unique_id"
        ),
        "booking_id",
        "history_id",
        "patient_id",
        col("referral").alias("referral_id"),
        date_of("referred").alias("referral_date"),
        date_of("created_at").alias("booked_date"),
        date_of("appointment_at").alias("activity_date"),
        "original_date",
        "activity",
        "hospital",
        "service",
        "anaesthetic",
        "history_status",
        *ENTRY_REASONS,
        "current_status",
        _is_current(),
        coalesce("outpatient", "inpatient").alias("procedure_performed"),
        _choose_by_source("Outpatient Procedure", "Inpatient", "Outpatient").alias(
            "source_type"
        ),
        *_RESOLVED_COLUMNS,
    )


def counselling_history(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = COUNSELLING_PERIOD,
    activities: tuple[str, ...] = COUNSELLING_ACTIVITIES,
) -> DataFrame:
    """Return the history entries of live counselling bookings where the entry's appointment date is in ``period``."""
    warehouse = Warehouse(spark, source)
    bookings = with_activity(get_live_bookings(warehouse), warehouse.codes)
    bookings = with_current_status(
        bookings.filter(text_in("activity", *activities)), warehouse
    )
    history = warehouse.table("booking_history").select(
        "booking_id",
        "history_id",
        date_of("appointment_at").alias("original_date"),
        *ENTRY_REASONS.values(),
    )
    flattened = skew_join(
        history.filter(period.holds("original_date")), bookings, ["booking_id"]
    )
    flattened = explode_patient_numbers(
        flattened, warehouse.table("patients"), include_merged=False
    )
    return warehouse.codes.decode(
        flattened, service="service_code", **ENTRY_REASONS
    ).select(
        "patient_id",
        *ENTRY_REASONS,
        "original_date",
        date_of("appointment_at").alias("appointment_date"),
        "activity",
        "service",
        "current_status",
        _is_current(),
    )


def _resolve_status(df: DataFrame, codes: CodeBook) -> DataFrame:
    decoded = codes.decode(
        df,
        status="status_code",
        outcome="outcome_code",
        own_reason="outcome_reason_code",
        deferral="deferral_code",
        **ENTRY_REASONS,
    )
    deferred_outcome, deferred_reason = split_outcome("deferral")
    outcome_columns = {
        "appointment_outcome": coalesce(deferred_outcome, "outcome", "status_reason"),
        "outcome_reason": coalesce(deferred_reason, "own_reason", "cancel_reason"),
    }
    did_not_proceed = contains_any(
        "appointment_outcome", DID_NOT_PROCEED, "Did not proceed"
    )
    status = first_match(
        [
            (did_not_proceed & ~text_in("status", NOT_SEEN), DID_NOT_PROCEED),
            (isnotnull("deferral"), DEFERRED),
            (contains_any("appointment_outcome", MISSED), MISSED),
        ],
        col("status"),
    )
    return decoded.withColumns(outcome_columns).withColumn("appointment_status", status)


def _explode_numbered(
    df: DataFrame, row_number_column: str, array_columns: Mapping[str, str]
) -> DataFrame:
    """Explode each array column, recomputing consecutive row numbers arithmetically to avoid another sort."""
    for alias, name in array_columns.items():
        df = df.select("*", posexplode_outer(name).alias("position", alias))
        row_number = (
            (col(row_number_column) - 1) * greatest(array_size(name), lit(1))
            + zeroifnull("position")
            + 1
        )
        df = df.withColumn(row_number_column, row_number).drop("position")
    return df


def _choose_by_source(
    outpatient_procedure: str, inpatient: str, outpatient: str
) -> Column:
    values_by_column = {
        "outpatient_procedures": outpatient_procedure,
        "inpatient_procedures": inpatient,
    }
    return first_match(
        ((array_size(name) > 0, value) for name, value in values_by_column.items()),
        outpatient,
    )


def _is_current() -> Column:
    return yes_no_flag(col("history_id") == col("current_history_id")).alias(
        "is_current"
    )
