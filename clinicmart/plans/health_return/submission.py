"""Build the final health return and publish it as a view or CSV export."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from clinicmart.defaults import RETURN_YEAR
from clinicmart.functions.coding import first_match, yes_no_flag
from clinicmart.functions.columns import all_of
from clinicmart.functions.dates import Period, date_literal
from clinicmart.functions.text import fold, text_in
from clinicmart.operators.ranking import flag_first_occurrence, deduplicate_by_key
from clinicmart.plans.health_return.coding import (
    CONTACT_COLUMNS,
    MALE,
    UNKNOWN_GENDER,
    get_contacts_in_scope,
    with_care_codes,
    with_contact_codes,
)
from clinicmart.plans.health_return.procedures import NOT_REPORTABLE
from clinicmart.plans.repairs.corrections import repair_activity
from clinicmart.sources.codes import CodeBook
from clinicmart.sources.exports import CSV, publish_persistent_view, publish_temp_view
from clinicmart.sources.store import Output, Store
from clinicmart.sources.views import qualify_view_name
from clinicmart.sources.warehouse import Overlay, Source, Warehouse

ORGANISATION = "ZZ9"
SUBMISSIONS = "health_submissions"

# Columns required by the submission schema but not available in the source systems.
_OTHER_METHOD_COLUMNS = (
    "other_method_1",
    "other_method_2",
    "post_coital_1",
    "post_coital_2",
)
_OTHER_CARE_COLUMNS = tuple(f"care_activity_{number}" for number in range(2, 7))

RETURN_COLUMNS = (
    "organisation_id",
    "clinic_id",
    "patient_id",
    "gender",
    "age",
    "ethnicity",
    "lsoa",
    "local_authority",
    "gp_practice",
    "attendance_date",
    "initial_contact",
    "consultation_medium",
    "location_type",
    "method_status",
    "main_method",
    *_OTHER_METHOD_COLUMNS,
    "care_activity_1",
    *_OTHER_CARE_COLUMNS,
)

# Maps each code list that excludes contacts from the return to the column it is matched against.
EXCLUSION_LISTS = {
    "excluded_contract": "monitoring_contract",
    "excluded_patient": "patient_id",
    "closed_clinic": "site_code",
}


def health_activity_return(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = RETURN_YEAR,
    organisation: str = ORGANISATION,
    view: str = "health_activity_return",
    output: Output = None,
) -> DataFrame:
    """Build the 25-column coded yearly health return and publish it as a view.

    If ``output`` is set, save the return as the next numbered version of the ``health_submissions`` table and
    register a persistent catalog view visible to other sessions. Otherwise, create a session-scoped temporary view.
    The return has no row ID, so a patient's identically coded contacts on the same day are deduplicated.
    """
    submission = _build_return(Warehouse(spark, source), period, organisation)
    if output is None:
        return publish_temp_view(submission, view)
    table = Store(spark, output).table(SUBMISSIONS)
    return publish_persistent_view(
        table.replace(submission, str(table.change_count() + 1)), view
    )


def return_resubmission(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = RETURN_YEAR,
    organisation: str = ORGANISATION,
    view: str = "submitted_health_return",
    output: Output = None,
) -> DataFrame:
    """Publish the return, repair the activity table, republish, and list the withdrawn and added rows.

    Both versions are retained. The second is read by view name in a new session, as a downstream consumer would.
    """
    root = Store(spark, output).root
    submit = partial(
        health_activity_return,
        spark,
        period=period,
        organisation=organisation,
        view=view,
        output=root,
    )
    original = submit(source)
    repair_activity(spark, source, output=root)
    submit(Overlay(source, root))
    revised = spark.newSession().table(qualify_view_name(spark, view))

    combined = original.withColumn("change", lit(-1)).union(
        revised.withColumn("change", lit(1))
    )
    changes = (
        combined.groupBy(*RETURN_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )
    change_type = when(col("change") < 0, "withdrawn").otherwise("added")
    return changes.select(change_type.alias("change_type"), *RETURN_COLUMNS)


def return_submission_export(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = RETURN_YEAR,
    organisation: str = ORGANISATION,
    output: Output = None,
) -> DataFrame:
    """Export the yearly return as CSV, then read the files back and summarise their contents.

    The files form the ``health_return`` table, which is replaced atomically on each run.
    """
    submission = _build_return(Warehouse(spark, source), period, organisation)
    exported = (
        Store(spark, output).table("health_return", CSV).replace(submission).read()
    )
    return exported.groupBy("clinic_id", "main_method", "care_activity_1").agg(
        count("*").alias("contacts"),
        count_if(col("initial_contact") == "Y").alias("initial_contacts"),
        F.min("attendance_date").alias("first_date"),
        F.max("attendance_date").alias("last_date"),
    )


def with_exclusion_flags(contacts: DataFrame, codes: CodeBook) -> DataFrame:
    """Add a flag column for each exclusion list, as required by ``exclusion_reason``."""
    for list_name, column in EXCLUSION_LISTS.items():
        contacts = codes.flag_listed(contacts, list_name, column, flag=list_name)
    return contacts


def exclusion_reason() -> Column:
    """Return the first matching exclusion reason for a coded contact, or null if none applies."""

    def is_null_or_listed(list_name: str) -> Column:
        return coalesce(list_name, lit(True))

    return first_match(
        [
            (is_null_or_listed("excluded_contract"), "contract"),
            (isnull("care_code"), "uncoded"),
            (text_in("care_code", NOT_REPORTABLE), "not_reportable"),
            (is_null_or_listed("excluded_patient"), "patient"),
            (is_null_or_listed("closed_clinic"), "clinic"),
        ]
    )


def _build_return(warehouse: Warehouse, period: Period, organisation: str) -> DataFrame:
    codes = warehouse.codes
    history = warehouse.table("patient_activity")
    # Activity after the period cannot affect the first-contact flag, so filter it out.
    history = history.filter(
        isnull("activity_date") | (col("activity_date") <= date_literal(period.end))
    )
    # Apply exclusions that need no care code before the first shuffle, so only the remaining rows are coded.
    contacts = with_exclusion_flags(get_contacts_in_scope(warehouse, period), codes)
    contacts = contacts.filter(all_of(~col(list_name) for list_name in EXCLUSION_LISTS))
    contacts = deduplicate_by_key(contacts, ["unique_id"])
    contacts = flag_first_occurrence(
        contacts,
        history,
        "unique_id",
        [fold("patient_id")],
        ["activity_date"],
        "is_first",
    )
    contacts = codes.patch(
        with_contact_codes(contacts, codes), "clinic_move", "clinic_id"
    )
    coded = with_care_codes(contacts, warehouse, period, [*CONTACT_COLUMNS, "is_first"])
    coded = coded.filter(~text_in("care_code", NOT_REPORTABLE))
    coded = codes.flag_listed(
        coded, "conflict_code", "care_code", "care_rules_out_male"
    )

    has_method = isnotnull("main_method")
    has_gender_conflict = (col("gender") == MALE) & (
        has_method | col("care_rules_out_male")
    )
    submission = coded.withColumns(
        {
            "organisation_id": lit(organisation),
            "gender": when(has_gender_conflict, UNKNOWN_GENDER).otherwise(
                col("gender")
            ),
            "initial_contact": yes_no_flag(col("is_first")),
            "method_status": when(has_method, col("method_status")),
            "care_activity_1": col("care_code"),
            **dict.fromkeys((*_OTHER_METHOD_COLUMNS, *_OTHER_CARE_COLUMNS), lit("")),
        }
    )
    return (
        submission.select(*RETURN_COLUMNS)
        .fillna("", ["method_status", "main_method"])
        .distinct()
    )
