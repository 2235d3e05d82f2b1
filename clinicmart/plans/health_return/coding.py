"""Map contacts to national codes for patient demographics, consultation setting and care activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    desc,
    explode_outer,
    greatest,
    struct,
    when,
)

from clinicmart.defaults import RETURN_YEAR
from clinicmart.functions.coding import recode
from clinicmart.functions.columns import is_true
from clinicmart.functions.dates import Period, impute_age
from clinicmart.functions.text import contains_any
from clinicmart.operators.ranking import deduplicate_by_key, top_n_per_key
from clinicmart.operators.rules import apply_rules
from clinicmart.plans.activity.facts import with_residence
from clinicmart.plans.health_return.medication import link_prescriptions
from clinicmart.plans.health_return.procedures import (
    code_procedures,
    is_device_appointment,
)
from clinicmart.plans.health_return.scope import (
    get_activity_in_scope,
    is_appointment,
    is_medication,
)
from clinicmart.sources.codes import CodeBook
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.warehouse import Source, Warehouse

# Gender codes are derived from recorded sex, falling back to the service used.
MALE, FEMALE, UNKNOWN_GENDER = "1", "2", "X"
GENDER_BY_SEX = {"Female": FEMALE, "Male": MALE}
GENDER_BY_SERVICE = {"TOP": FEMALE, "VAS": MALE}

UNKNOWN_PRACTICE = "V81999"

# Keywords that identify a remote contact, and the (remote, in-person) codes for each setting column.
REMOTE_WORDS = ("phone", "tele")
SETTING_CODES = {"consultation_medium": ("02", "01"), "location_type": ("A01", "B01")}

# Maps each care rule field to the column it is matched against.
RULE_CONDITION_COLUMNS = {
    "rule_service": "service_name",
    "label": "activity",
    "rule_procedure": "procedure_performed",
    "rule_previous": "previous_method",
    "rule_current": "current_method",
}

CONTACT_COLUMNS = (
    "clinic_id",
    "patient_id",
    "gender",
    "age",
    "ethnicity",
    "lsoa",
    "local_authority",
    "gp_practice",
    "attendance_date",
    *SETTING_CODES,
)

_METHOD_INPUT_COLUMNS = (
    "unique_id",
    "patient_id",
    "referral_id",
    "activity_id",
    "activity_date",
    "activity",
    "source_type",
    "appointment_outcome",
    "procedure_performed",
    "pricing_activity",
)


def return_contact_coding(
    spark: SparkSession, source: Source, *, period: Period = RETURN_YEAR
) -> DataFrame:
    """Code the gender, age, residence, GP practice and setting of every in-scope contact."""
    warehouse = Warehouse(spark, source)
    coded = with_contact_codes(
        get_contacts_in_scope(warehouse, period), warehouse.codes
    )
    return coded.select("unique_id", *CONTACT_COLUMNS).distinct()


def return_care_coding(
    spark: SparkSession, source: Source, *, period: Period = RETURN_YEAR
) -> DataFrame:
    """Assign a contraceptive method and care activity code to every in-scope contact.

    The code comes from the first matching rule in the ``care_rule`` list, falling back to the procedure.
    """
    warehouse = Warehouse(spark, source)
    return with_care_codes(
        deduplicate_by_key(get_contacts_in_scope(warehouse, period), ["unique_id"]),
        warehouse,
        period,
    )


def get_contacts_in_scope(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return in-scope activity excluding prescriptions, which are reported through their appointments."""
    return get_activity_in_scope(warehouse, period).filter(~is_medication())


def get_care_rules(codes: CodeBook) -> DataFrame:
    """Return the decision table for care activity codes."""
    rules = codes.entries("care_rule").select(
        "code_id", array(*RULE_CONDITION_COLUMNS), "mapped"
    )
    return rules.toDF("rule_id", "tests", "outcome")


def with_contact_codes(contacts: DataFrame, codes: CodeBook) -> DataFrame:
    """Add the ``CONTACT_COLUMNS``. If the first non-null GP practice is invalid, the others are not tried."""
    practice = coalesce("eligibility_practice", "referral_practice", "patient_practice")
    flagged = codes.flag_listed(
        with_residence(contacts, codes),
        "invalid_practice",
        practice,
        "invalid_practice",
    )
    is_remote = contains_any("activity", *REMOTE_WORDS)
    return flagged.withColumns(
        {
            "clinic_id": col("site_code"),
            "gender": recode(
                "sex",
                GENDER_BY_SEX,
                recode("service_name", GENDER_BY_SERVICE, UNKNOWN_GENDER),
            ),
            "age": impute_age("age_at_activity", "dob", "activity_date"),
            "gp_practice": when(~col("invalid_practice"), practice).otherwise(
                UNKNOWN_PRACTICE
            ),
            "attendance_date": col("activity_date"),
            **{
                name: when(is_remote, remote).otherwise(on_site)
                for name, (remote, on_site) in SETTING_CODES.items()
            },
        }
    ).drop("invalid_practice")


def with_care_codes(
    contacts: DataFrame,
    warehouse: Warehouse,
    period: Period,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the ID, ``extra_cols``, ``method_status``, ``main_method`` and ``care_code`` of each distinct contact.

    Prescription values take precedence over procedure values. If a contact has several candidate codings,
    select the one with the highest status, breaking ties by lowest method and then highest care code.
    """
    # Methods are aggregated to one row per ID, so contacts already partitioned by ID are not reshuffled.
    candidates = (
        contacts.join(_get_methods_by_contact(warehouse, period), "unique_id", "left")
        .withColumn(
            "ambiguous",
            is_true(greatest(array_size("prescribed"), array_size("device")) > 1),
        )
        .withColumn("prescribed", explode_outer("prescribed"))
        .withColumn("device", explode_outer("device"))
        .select("*", "prescribed.*")
    )
    rule_cols = list(RULE_CONDITION_COLUMNS.values())
    input_cols = dict.fromkeys(
        ["unique_id", *extra_cols, *rule_cols, "method_status", "device", "ambiguous"]
    )
    coded = apply_rules(
        snapshot(candidates.select(*input_cols)),
        get_care_rules(warehouse.codes),
        rule_cols,
        "care_code",
    ).select(
        "unique_id",
        *extra_cols,
        coalesce("method_status", "device.method_status").alias("method_status"),
        coalesce("current_method", "device.current_method").alias("main_method"),
        coalesce("care_code", "device.care_code").alias("care_code"),
        "ambiguous",
    )
    coded = warehouse.codes.patch(coded, "method_code", "main_method")
    order_by = [desc("method_status"), "main_method", desc("care_code")]
    resolved = top_n_per_key(coded.filter("ambiguous"), ["unique_id"], order_by)
    return coded.filter(~col("ambiguous")).union(resolved).drop("ambiguous")


def _get_methods_by_contact(warehouse: Warehouse, period: Period) -> DataFrame:
    """Collect distinct prescription and device codings per contact. Code and price lists bound the array sizes."""
    # Snapshot this extract because it is scanned several times; device scans read only the device partition.
    activity = get_activity_in_scope(warehouse, period).filter(
        is_medication() | is_appointment()
    )
    activity = snapshot(
        activity.select(
            *_METHOD_INPUT_COLUMNS, is_true(is_device_appointment()).alias("is_device")
        ),
        "is_device",
    )
    prescriptions = link_prescriptions(activity, warehouse, period).select(
        col("appointment_unique_id").alias("unique_id"),
        struct("method_status", "current_method", "previous_method").alias(
            "prescribed"
        ),
    )
    procedures = code_procedures(activity.filter("is_device")).select(
        "unique_id",
        struct("method_status", "current_method", "care_code").alias("device"),
    )
    methods = prescriptions.unionByName(procedures, allowMissingColumns=True)
    return methods.groupBy("unique_id").agg(
        *(collect_set(name).alias(name) for name in ("prescribed", "device"))
    )
