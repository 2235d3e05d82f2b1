"""Code device insertions and removals that have no prescription identifying the contraceptive method.

The device is parsed from the procedure and pricing descriptions instead. Pricing is often entered on the
wrong row of an insertion/removal pair, so both rows are checked.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    desc,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    replace,
    size,
    struct,
    transform,
    when,
)

from clinicmart.defaults import RETURN_YEAR
from clinicmart.functions.coding import NEW, classify_transition, first_match
from clinicmart.functions.dates import Period
from clinicmart.functions.text import fold, contains_any, text_in
from clinicmart.operators.joins import skew_join
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.operators.updates import delete_where
from clinicmart.plans.health_return.scope import get_activity_in_scope, is_appointment
from clinicmart.sources.warehouse import Source, Warehouse

# Activities where devices are fitted or removed, and outcomes that indicate no procedure was performed.
DEVICE_ACTIVITIES = ("LARC", "LARC Consultation")
UNFINISHED_OUTCOMES = ("Rebook Required", "Right Care required")

# Care activity codes used in the health return.
REMOVAL_CODES = {"implant": "19", "ius": "20", "iud": "21"}
CONTRACEPTIVE_CARE = "01"
NOT_REPORTABLE = "00"


def procedure_pairs(
    spark: SparkSession, source: Source, *, period: Period = RETURN_YEAR
) -> DataFrame:
    """Pair each device appointment with the patient's same-day insertions and removals, lowercasing descriptions."""
    return _pair_procedures(get_activity_in_scope(Warehouse(spark, source), period))


def procedure_episodes(
    spark: SparkSession, source: Source, *, period: Period = RETURN_YEAR
) -> DataFrame:
    """Assign a method status and care activity code to each insertion/removal pair.

    Pairs whose swapped pricing could not be corrected are dropped.
    """
    return code_procedures(get_activity_in_scope(Warehouse(spark, source), period))


def code_procedures(activity: DataFrame) -> DataFrame:
    """Return the valid procedure pairs from in-scope activity, with their ``method_status`` and ``care_code``."""
    has_swapped_pricing = contains_any("previous_method", "fitting") | contains_any(
        "current_method", "removal"
    )
    pairs = delete_where(_pair_procedures(activity), has_swapped_pricing)

    fallback_status = classify_transition(
        "removal", "insertion", when(isnotnull("insertion"), NEW)
    )
    removal_code = first_match(
        [
            *(
                (col("previous_method") == device, code)
                for device, code in REMOVAL_CODES.items()
            ),
            (col("removal") == "implant", REMOVAL_CODES["implant"]),
            (isnull("previous_method"), NOT_REPORTABLE),
        ],
        CONTRACEPTIVE_CARE,
    )
    is_removal_only = isnull("insertion") & isnotnull("removal")
    return pairs.withColumns(
        {
            "method_status": classify_transition(
                "previous_method", "current_method", fallback_status
            ),
            "care_code": when(is_removal_only, removal_code).otherwise(
                CONTRACEPTIVE_CARE
            ),
        }
    )


def is_device_appointment() -> Column:
    """Check whether a row is a completed appointment where a device may have been fitted or removed."""
    is_completed = ~text_in("appointment_outcome", *UNFINISHED_OUTCOMES)
    return text_in("activity", *DEVICE_ACTIVITIES) & is_appointment() & is_completed


def _pair_procedures(activity: DataFrame) -> DataFrame:
    join_keys = ["patient", "activity_date"]
    procedure_kinds = ("insertion", "removal")
    candidates = activity.filter(is_device_appointment()).select(
        "unique_id",
        "activity_id",
        "activity_date",
        fold("patient_id").alias("patient"),
        fold("procedure_performed").alias("procedure"),
        fold("pricing_activity").alias("pricing"),
    )
    appointments = top_n_per_key(
        candidates, ["activity_id"], ["activity_date", desc("procedure"), "unique_id"]
    )
    # Collect distinct descriptions per patient and day. Price lists bound the set size, even for hot keys.
    descriptions = struct("procedure", "pricing")
    daily_procedures = candidates.groupBy(*join_keys).agg(
        *(
            collect_set(when(contains_any("procedure", kind), descriptions)).alias(kind)
            for kind in procedure_kinds
        )
    )

    def get_procedures_with_fallback(kind: str) -> Column:
        row_procedure = when(contains_any("procedure", kind), col("procedure")).alias(
            "procedure"
        )
        fallback = struct(row_procedure, lit(None).cast("string").alias("pricing"))
        return when(size(kind) > 0, col(kind)).otherwise(array(fallback))

    insertions, removals = map(get_procedures_with_fallback, procedure_kinds)
    pairs = transform(
        insertions,
        lambda insertion: transform(
            removals, lambda removal: _build_device_struct(insertion, removal)
        ),
    )
    joined = skew_join(appointments, daily_procedures, join_keys, "left")
    return joined.select("unique_id", inline(array_distinct(flatten(pairs))))


def _build_device_struct(insertion: Column, removal: Column) -> Column:
    insertion_pricing = insertion["pricing"]
    removal_pricing = removal["pricing"]
    device_pricing = when(insertion_pricing != "fitting only", insertion_pricing)
    fitted_device = when(
        contains_any(removal_pricing, "fitting"), removal_pricing
    ).otherwise(device_pricing)
    removed_device = when(
        contains_any(insertion_pricing, "removal"), insertion_pricing
    ).otherwise(removal_pricing)
    return struct(
        _remove_substring(insertion["procedure"], " insertion").alias("insertion"),
        _remove_substring(removal["procedure"], " removal").alias("removal"),
        _remove_substring(fitted_device, "fitting only - ").alias("current_method"),
        _remove_substring(removed_device, " removal").alias("previous_method"),
    )


def _remove_substring(text: Column, substring: str) -> Column:
    return replace(text, lit(substring))
