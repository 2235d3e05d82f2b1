"""Classification of scans by same-day activity, which determines whether a scan can be billed separately."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clinicmart.functions.coding import label_presence
from clinicmart.functions.text import is_yes, text_in
from clinicmart.operators.events import join_same_day_events
from clinicmart.sources.warehouse import Source, Warehouse

# Report labels keyed by the presence of (consultation, treatment, non-chargeable activity).
SCAN_LABELS = {
    (False, False, False): "No Activity",
    (True, False, False): "Consultation Only",
    (False, True, False): "Treatment Only",
    (True, True, False): "Consultation and Treatment",
    (False, False, True): "Non-Chargable Activity",
    (True, False, True): "Consultation and Non-Chargable Activity",
    (False, True, True): "Treatment and Non-Chargable Activity",
    (True, True, True): "Consultation, Treatment and Non-Chargable Activity",
}

# Non-chargeable rows with these values do not count as a separate activity.
IGNORED_STATUSES = ("DNP", "Deferred")
IGNORED_SOURCES = ("Inpatient", "Ultrasound")
IGNORED_ACTIVITIES = (
    "MA Treatment",
    "STOP <12w (1hr prep)",
    "ERPC",
    "Telemedicine Collection",
)

_SCAN_COLUMNS = (
    "unique_id",
    "patient_id",
    "referral_id",
    "activity_id",
    "activity_date",
    "activity",
    "fee",
    "eligibility_contract",
    "commissioner",
)
_COMPANION_COLUMNS = {
    "consultation": ("activity", "fee"),
    "treatment": ("activity", "fee"),
    "other": (
        "activity",
        "fee",
        "appointment_outcome",
        "appointment_status",
        "outcome_reason",
        "source_type",
    ),
}


def scan_same_day_activity(
    spark: SparkSession, source: Source, *, since: date = date(2025, 4, 1)
) -> DataFrame:
    """Classify each ultrasound scan by the attended activity with the same referral and date.

    Each scan is joined to at most one consultation, one treatment and one non-chargeable activity,
    taking the lowest id for each. A scan never matches itself, but a second chargeable scan counts as
    a consultation.
    """
    activity = Warehouse(spark, source).between("patient_activity", since)
    is_attended = is_yes("attended_flag")
    is_non_treatment = text_in("treatment_flag", "N")
    counts_as_activity = (
        ~text_in("appointment_status", *IGNORED_STATUSES)
        & ~text_in("source_type", *IGNORED_SOURCES)
        & ~text_in("activity", *IGNORED_ACTIVITIES)
    )
    scans = join_same_day_events(
        activity,
        is_anchor=text_in("source_type", "Ultrasound"),
        keys=["referral_id", "activity_date"],
        row_id="unique_id",
        roles={
            "consultation": is_attended & is_non_treatment & is_yes("chargeable_flag"),
            "treatment": is_attended
            & is_yes("treatment_flag")
            & is_yes("chargeable_flag"),
            "other": is_attended
            & is_non_treatment
            & text_in("chargeable_flag", "N")
            & counts_as_activity,
        },
        anchor_columns=_SCAN_COLUMNS,
        companion_columns=_COMPANION_COLUMNS["other"],
    )
    detail_columns = [
        col(f"{role}.{name}").alias(f"{role}_{name}")
        for role, names in _COMPANION_COLUMNS.items()
        for name in names
    ]
    label = label_presence(
        [f"{role}.activity" for role in _COMPANION_COLUMNS], SCAN_LABELS
    )
    return scans.select(
        *_SCAN_COLUMNS, *detail_columns, label.alias("scan_with_activity")
    )
