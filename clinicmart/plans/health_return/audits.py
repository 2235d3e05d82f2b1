"""Checks to run before the return is signed off."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from clinicmart.defaults import RETURN_YEAR
from clinicmart.functions.coding import first_match
from clinicmart.functions.columns import is_true, sums
from clinicmart.functions.dates import Period
from clinicmart.functions.text import fold_columns
from clinicmart.operators.ranking import deduplicate_by_key
from clinicmart.operators.rules import compute_rule_coverage
from clinicmart.plans.activity.facts import deduplicate_activity
from clinicmart.plans.health_return.coding import (
    RULE_CONDITION_COLUMNS,
    get_care_rules,
    get_contacts_in_scope,
    with_care_codes,
)
from clinicmart.plans.health_return.scope import is_medication, with_own_site
from clinicmart.plans.health_return.submission import (
    EXCLUSION_LISTS,
    exclusion_reason,
    with_exclusion_flags,
)
from clinicmart.sources.warehouse import Source, Warehouse


def return_exclusion_audit(
    spark: SparkSession, source: Source, *, period: Period = RETURN_YEAR
) -> DataFrame:
    """Count distinct activity rows and sum their fees by service and first exclusion reason (or "included")."""
    warehouse = Warehouse(spark, source)
    columns = [*fold_columns("service_name"), "total_fee"]

    activity = with_own_site(warehouse, warehouse.table("patient_activity"))
    activity = warehouse.codes.flag_listed(
        activity, "attended_status", "appointment_status", "attended"
    )
    scope_checks = {
        "period": period.holds("activity_date"),
        "status": col("attended"),
        "site": col("own_site"),
        "source": ~is_medication(),
    }
    failed_check = first_match(
        (~is_true(condition), reason) for reason, condition in scope_checks.items()
    )
    out_of_scope = deduplicate_activity(
        activity, failed_check.alias("reason"), *columns
    ).filter(isnotnull("reason"))

    contacts = deduplicate_by_key(
        get_contacts_in_scope(warehouse, period), ["unique_id"]
    )
    coded_contacts = with_care_codes(
        contacts,
        warehouse,
        period,
        ["service_name", "total_fee", *EXCLUSION_LISTS.values()],
    )
    audit_reason = coalesce(exclusion_reason(), lit("included"))
    in_scope = with_exclusion_flags(coded_contacts, warehouse.codes).select(
        "unique_id", audit_reason.alias("reason"), *columns
    )
    return (
        out_of_scope.unionByName(in_scope)
        .groupBy("reason", "service_name")
        .agg(count("*").alias("activities"), *sums("total_fee"))
    )


def care_rule_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the activity rows that each care rule matches and is selected for, to find unused and shadowed rules.

    Prescriptions are not joined here, so conditions on methods are evaluated against null. The row with
    a null ``code_id`` counts the activity that no rule matches.
    """
    warehouse = Warehouse(spark, source)
    activity = deduplicate_activity(
        warehouse.table("patient_activity"),
        "service_name",
        "activity",
        "procedure_performed",
    )
    input_columns = [
        name if name in activity.columns else lit(None).cast("string")
        for name in RULE_CONDITION_COLUMNS.values()
    ]
    coverage = compute_rule_coverage(
        activity, get_care_rules(warehouse.codes), input_columns
    )
    return coverage.withColumnsRenamed({"rule_id": "code_id", "outcome": "care_code"})
