"""Safety checks on patient self-referrals, whose bookings were not reviewed by staff."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, inline

from clinicmart.defaults import AS_OF
from clinicmart.functions.dates import combine_date_time, date_of, on_or_after
from clinicmart.functions.text import text_in
from clinicmart.operators.joins import anti_join, skew_join
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.operators.updates import delete_where
from clinicmart.plans.bookings.common import BOOKED, CANCELLED, MISSED, with_activity
from clinicmart.plans.patients import explode_patient_numbers
from clinicmart.sources.warehouse import Source, Warehouse

ONLINE_CHANNEL = "portal_api"
CONSULTATION_VALID_MONTHS = 6
CONSULTATION_FORM = "Consultation Assessment"

# Treatments excluded from these checks.
VASECTOMY = "VAS Treatment"
REPEAT_VASECTOMY = "VAS Re-op"

_TREATMENT_COLUMNS = (
    "booking_id",
    "patient_id",
    "referral_id",
    "activity",
    "treatment_status",
    "treatment_start",
)
_TREATMENT_SORT_COLUMNS = ("treatment_start", "booking_id", "patient_id")


def upcoming_treatments(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    channel: str = ONLINE_CHANNEL
) -> DataFrame:
    """List treatments scheduled on or after ``as_of`` for a channel's referrals, once per patient number."""
    treatments = _get_upcoming_treatments(Warehouse(spark, source), as_of, channel)
    return treatments.select(
        *_TREATMENT_COLUMNS, "patient_created_by", "referral_created_by"
    )


def treatments_without_consultation(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    channel: str = ONLINE_CHANNEL
) -> DataFrame:
    """List, soonest first, the upcoming treatments whose referral has no valid consultation.

    A consultation is valid if it is at most six months old or still ahead, and was neither cancelled
    nor missed.
    """
    warehouse = Warehouse(spark, source)
    treatments = _get_booked_treatments(warehouse, as_of)
    consultations = _get_valid_consultations(warehouse, as_of)
    unmatched = _filter_by_channel(
        anti_join(treatments, consultations, ["referral_id"]), warehouse, channel
    )
    return unmatched.select(*_TREATMENT_COLUMNS).orderBy(*_TREATMENT_SORT_COLUMNS)


def treatment_consultations(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    channel: str = ONLINE_CHANNEL
) -> DataFrame:
    """Show, soonest first, each upcoming treatment beside its referral's latest valid consultation and form.

    This catches what a mere check for a consultation misses: one that is booked for after the
    treatment, or whose assessment form was never finished.
    """
    warehouse = Warehouse(spark, source)
    consultations = _get_valid_consultations(warehouse, as_of).withColumn(
        "starts", _appointment_start()
    )
    latest_first = [
        date_of("appointment_at").desc(),
        desc("starts"),
        desc("booking_id"),
    ]
    consultations = top_n_per_key(consultations, ["referral_id"], latest_first).select(
        "referral_id",
        col("activity").alias("consultation_activity"),
        col("status").alias("consultation_status"),
        col("starts").alias("consultation_start"),
        col("created_by").alias("consultation_booked_by"),
    )
    forms = consultation_forms(spark, source, as_of=as_of, channel=channel)
    forms = top_n_per_key(forms, ["referral_id"], [desc("created_at"), "form_status"])

    report = _get_upcoming_treatments(warehouse, as_of, channel).select(
        *_TREATMENT_COLUMNS
    )
    for latest_df in (consultations, forms.select("referral_id", "form_status")):
        report = skew_join(report, latest_df, ["referral_id"], "left")
    return report.orderBy(*_TREATMENT_SORT_COLUMNS)


def consultation_forms(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    channel: str = ONLINE_CHANNEL
) -> DataFrame:
    """List assessment forms from the last six months for a channel's referrals, excluding those recorded in error."""
    referrals = (
        Warehouse(spark, source)
        .table("referrals")
        .filter(text_in("created_by", channel))
    )
    forms = referrals.select("referral_id", inline("forms")).filter(
        text_in("form_name", CONSULTATION_FORM)
        & on_or_after("created_at", as_of, CONSULTATION_VALID_MONTHS)
    )
    return delete_where(forms, col("rie")).drop("rie")


def _get_bookings_by_group(warehouse: Warehouse, activity_group: str) -> DataFrame:
    codes = warehouse.codes
    bookings = with_activity(warehouse.table("bookings"), codes)
    enriched = codes.look_up(
        bookings, "activity", "activity", activity_group="activity_group"
    )
    return codes.decode(
        enriched.filter(text_in("activity_group", activity_group)), status="status_code"
    )


def _appointment_start() -> Column:
    return combine_date_time("appointment_at", "start_time")


def _get_valid_consultations(warehouse: Warehouse, as_of: date) -> DataFrame:
    return _get_bookings_by_group(warehouse, "Consultation").filter(
        on_or_after("appointment_at", as_of, CONSULTATION_VALID_MONTHS)
        & ~text_in("status", CANCELLED, MISSED)
        & ~text_in("activity", VASECTOMY)
    )


def _get_upcoming_treatments(
    warehouse: Warehouse, as_of: date, channel: str
) -> DataFrame:
    return _filter_by_channel(
        _get_booked_treatments(warehouse, as_of), warehouse, channel
    )


def _get_booked_treatments(warehouse: Warehouse, as_of: date) -> DataFrame:
    return _get_bookings_by_group(warehouse, "Treatment").filter(
        on_or_after("appointment_at", as_of)
        & text_in("status", BOOKED)
        & ~text_in("activity", VASECTOMY, REPEAT_VASECTOMY)
    )


def _filter_by_channel(
    treatments: DataFrame, warehouse: Warehouse, channel: str
) -> DataFrame:
    referrals = warehouse.table("referrals").filter(text_in("created_by", channel))
    treatments = skew_join(
        treatments,
        referrals.select("referral_id", col("created_by").alias("referral_created_by")),
        ["referral_id"],
    )
    treatments = explode_patient_numbers(
        treatments,
        warehouse.table("patients"),
        col("created_by").alias("patient_created_by"),
        include_merged=True,
    )
    return treatments.withColumns(
        {"treatment_status": col("status"), "treatment_start": _appointment_start()}
    )
