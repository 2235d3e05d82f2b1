"""Data quality checks for booking errors that would otherwise silently affect reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from clinicmart.functions.coding import first_match
from clinicmart.functions.columns import is_true
from clinicmart.functions.dates import date_of
from clinicmart.functions.text import fold, fold_columns, text_in
from clinicmart.operators.joins import skew_join
from clinicmart.plans.activity.facts import deduplicate_activity
from clinicmart.plans.bookings.common import DEFERRED, DID_NOT_PROCEED
from clinicmart.plans.patients import patient_numbers
from clinicmart.sources.warehouse import Source, Warehouse

# Source types of the activity rows that are copied from bookings.
APPOINTMENT_SOURCES = ("Outpatient", "Outpatient Procedure", "Inpatient")


def booking_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List each booking's orphaned foreign keys, unknown codes, history issues and ambiguous patient numbers."""
    warehouse = Warehouse(spark, source)
    bookings = warehouse.table("bookings")
    patients = warehouse.table("patients")

    def find_orphans(key: str, parent_df: DataFrame) -> DataFrame:
        return skew_join(
            bookings.filter(isnotnull(key)), parent_df.select(key), [key], "left_anti"
        )

    ambiguous_patients = patients.filter(
        array_size(patient_numbers(include_merged=False)) > 1
    ).select("patient_key")
    code_columns = [name for name in bookings.columns if name.endswith("_code")]
    bookings_by_issue = {
        "unknown_patient": find_orphans("patient_key", patients),
        "unknown_referral": find_orphans("referral_id", warehouse.table("referrals")),
        "unknown_code": warehouse.codes.keep_unknown(bookings, *code_columns),
        "many_numbers": skew_join(
            bookings, ambiguous_patients, ["patient_key"], "left_semi"
        ),
    }
    issues = [
        df.select("booking_id", lit(issue).alias("issue"))
        for issue, df in bookings_by_issue.items()
    ]
    return reduce(
        DataFrame.unionByName,
        issues,
        _find_history_issues(bookings, warehouse.table("booking_history")),
    )


def _find_history_issues(bookings: DataFrame, history: DataFrame) -> DataFrame:
    booking_keys = bookings.select("booking_id", "current_history_id")
    current_history_id = col("current_history_id")
    summaries = (
        skew_join(history, booking_keys, ["booking_id"])
        .groupBy("booking_id")
        .agg(
            F.max(struct("changed_at", "history_id"))["history_id"].alias("last_id"),
            F.max(current_history_id.eqNullSafe(col("history_id"))).alias(
                "points_at_own"
            ),
        )
    )
    checks = {
        "no_history": isnull("last_id"),
        "bad_pointer": ~coalesce("points_at_own", current_history_id.isNull()),
        "stale_pointer": col("points_at_own") & (current_history_id != col("last_id")),
    }
    issue = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    ).alias("issue")
    return (
        booking_keys.join(summaries, "booking_id", "left")
        .select("booking_id", issue)
        .filter(isnotnull("issue"))
    )


def booking_fact_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile bookings against the activity table and report the first discrepancy for each booking."""
    warehouse = Warehouse(spark, source)
    activity = warehouse.table("patient_activity")
    appointments = deduplicate_activity(
        activity.filter(
            isnotnull("activity_id") & text_in("source_type", *APPOINTMENT_SOURCES)
        ),
        col("activity_id").alias("booking_id"),
        "activity_date",
        *fold_columns("appointment_status"),
    )
    # All of a booking's rows equal a value if and only if their min and max do. Wrapping values in a
    # struct makes the comparison null-safe.
    date_struct = struct(col("activity_date").alias("value"))
    is_derived_status = is_true(
        text_in("appointment_status", DID_NOT_PROCEED, DEFERRED)
    )
    status_struct = when(
        ~is_derived_status, struct(col("appointment_status").alias("value"))
    )
    activity_summary = appointments.groupBy("booking_id").agg(
        count("*").alias("activity_rows"),
        array(F.min(date_struct), F.max(date_struct)).alias("days"),
        array(F.min(status_struct), F.max(status_struct)).alias("statuses"),
    )

    def has_mismatch(min_max_column: str, expected: Column) -> Column:
        expected_struct = struct(expected.alias("value"))
        return (get(min_max_column, 0) != expected_struct) | (
            get(min_max_column, 1) != expected_struct
        )

    bookings = warehouse.table("bookings").withColumn("live", isnull("rie"))
    joined = warehouse.codes.decode(
        bookings.join(activity_summary, "booking_id", "full"), status="status_code"
    )
    finding = first_match(
        [
            (isnull("activity_rows"), when(col("live"), "missing_activity")),
            (isnull("live"), "no_booking"),
            (~col("live"), "void_booking"),
            (has_mismatch("days", date_of("appointment_at")), "date_differs"),
            (has_mismatch("statuses", fold("status")), "status_differs"),
        ]
    )
    findings = joined.select(
        "booking_id",
        finding.alias("finding"),
        zeroifnull("activity_rows").alias("activity_rows"),
    )
    return findings.filter(isnotnull("finding"))
