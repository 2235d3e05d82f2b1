"""Link prescriptions to appointments and derive the patient's contraceptive method status.

Prescriptions have no appointment key, so they are matched by patient on the same day or by referral on nearby
days. This takes two sorts: all rows by patient, then the rows that are still needed by referral.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from clinicmart.defaults import RETURN_YEAR
from clinicmart.functions.coding import NEW, classify_transition, first_match, recode
from clinicmart.functions.columns import is_true
from clinicmart.functions.dates import Period
from clinicmart.functions.text import fold, contains_any, text_in
from clinicmart.operators.events import nearest_event, previous_event, with_day_context
from clinicmart.operators.hot_keys import HotKeys
from clinicmart.plans.health_return.scope import (
    get_activity_in_scope,
    is_appointment,
    is_medication,
)
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.warehouse import Source, Warehouse

# A collected prescription is linked to the remote treatment that issued it.
COLLECTION = "Telemedicine Collection"
COLLECTION_TARGETS = ("Telemedicine MA",)
COLLECTION_DAYS_BACK = 14

# A prescription with no regular same-day appointment is linked to one of these treatments.
UNATTACHED_TARGETS = ("Telemedicine MA", "MA Treatment", "LARC")
UNATTACHED_DAYS_BACK = 20

# Maps each removal procedure to the contraceptive method it discontinues.
REMOVED_DEVICES = {"Implant Removal": "Implant", "IUD/IUS Removal": "IUD"}

LOWEST_PRIORITY = 3

_LINK_COLUMNS = ("unique_id", "patient_id", "activity_date", "appointment_unique_id")


def medication_links(
    spark: SparkSession, source: Source, *, period: Period = RETURN_YEAR
) -> DataFrame:
    """Link each prescription to its appointment, dropping unmatched prescriptions.

    Among the patient's same-day appointments, prefer an insertion, then a removal, then any other appointment.
    If that other appointment is a collection or is missing, the nearest treatment on the same
    referral takes precedence.
    """
    return medication_episodes(spark, source, period=period).select(*_LINK_COLUMNS)


def medication_episodes(
    spark: SparkSession, source: Source, *, period: Period = RETURN_YEAR
) -> DataFrame:
    """Classify each linked prescription as starting (1), changing (2) or maintaining (3) a method.

    The previous method comes from the patient's most recent prior prescription date, falling back to the
    device removed on the same day.
    """
    warehouse = Warehouse(spark, source)
    linked = link_prescriptions(
        get_activity_in_scope(warehouse, period), warehouse, period
    )
    return linked.distinct().drop("referral_id")


def link_prescriptions(
    activity: DataFrame, warehouse: Warehouse, period: Period
) -> DataFrame:
    """Link the period's in-scope prescriptions to appointments and add their methods. Duplicates are retained."""
    # Detect hot keys on the source table, where each count scans only one column.
    raw_activity = warehouse.between(
        "patient_activity", period.start, period.end
    ).withColumn("patient", fold("patient_id"))
    hot_patients, hot_referrals = (
        HotKeys.find([key], raw_activity) for key in ("patient", "referral_id")
    )

    enriched = warehouse.codes.look_up(
        activity, "activity", "activity", method="larc_type", priority="match_priority"
    )
    df = _with_same_day_appointments(
        enriched.withColumn("patient", fold("patient_id")), hot_patients
    )
    df = _with_referral_treatments(
        df if hot_referrals.table is None else snapshot(df), activity, hot_referrals
    )

    referral_match = first_match(
        [
            (isnull("other"), col("if_unattached")),
            (col("other.is_collection"), col("if_collected")),
        ]
    )
    previous_method = coalesce("earlier.event.method", "removal.device")
    method_cols = {
        "current_method": col("method"),
        "previous_date": col("earlier.day"),
        "previous_method": previous_method,
        "method_status": classify_transition(
            fold(previous_method), fold("method"), NEW
        ),
    }
    appointment_id = coalesce(
        referral_match, "insertion.unique_id", "removal.unique_id", "other.unique_id"
    )
    return (
        df.withColumns({"appointment_unique_id": appointment_id, **method_cols})
        .filter(isnotnull("appointment_unique_id"))
        .select(*_LINK_COLUMNS, *method_cols, "referral_id")
    )


def _with_same_day_appointments(activity: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return prescriptions with their same-day insertion, removal and other appointment, and prior prescription."""
    is_eligible = is_appointment() & ~text_in("activity", "Pre Assessment")
    is_insertion = contains_any("procedure_performed", "insert")
    is_removal = contains_any("procedure_performed", "removal")
    device = recode("procedure_performed", REMOVED_DEVICES).alias("device")
    priority = coalesce("priority", lit(LOWEST_PRIORITY))
    is_collection = text_in("activity", COLLECTION).alias("is_collection")
    appointments = {
        "insertion": when(
            is_eligible & is_insertion, struct("activity_id", "unique_id")
        ),
        "removal": when(is_eligible & is_removal, struct("unique_id", device)),
        "other": when(
            is_eligible & ~is_true(is_insertion | is_removal),
            struct(priority, "unique_id", is_collection),
        ),
    }
    df = with_day_context(
        activity.filter(is_eligible | is_medication()),
        is_medication(),
        hot_keys,
        "activity_date",
        choices={
            **appointments,
            "prescription": when(is_medication(), struct("unique_id", "method")),
        },
        context={
            "earlier": previous_event("prescription", hot_keys.keys, "activity_date")
        },
    )
    return df.select(
        "unique_id",
        "patient_id",
        "referral_id",
        "activity_date",
        "method",
        *appointments,
        "earlier"
    )


def _with_referral_treatments(
    prescriptions: DataFrame, activity: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add each prescription's nearest treatment on the same referral, for both the collected and unattached cases."""
    date_col = "activity_date"
    targets = {"issuer": COLLECTION_TARGETS, "treatment": UNATTACHED_TARGETS}
    treatments = activity.filter(
        is_appointment() & text_in("activity", *COLLECTION_TARGETS, *UNATTACHED_TARGETS)
    )
    treatments = treatments.select("unique_id", "referral_id", date_col, "activity")
    return with_day_context(
        prescriptions.unionByName(treatments, allowMissingColumns=True),
        isnull("activity"),
        hot_keys,
        date_col,
        choices={
            name: when(text_in("activity", *labels), col("unique_id"))
            for name, labels in targets.items()
        },
        context={
            "if_collected": nearest_event(
                "issuer", hot_keys.keys, date_col, COLLECTION_DAYS_BACK
            ),
            "if_unattached": nearest_event(
                "treatment", hot_keys.keys, date_col, UNATTACHED_DAYS_BACK
            ),
        },
    )
