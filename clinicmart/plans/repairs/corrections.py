"""Corrections to the activity table from patch lists and source system extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
)

from clinicmart.functions.columns import any_of, is_distinct_from
from clinicmart.functions.text import fold_columns
from clinicmart.operators.ranking import deduplicate_by_key
from clinicmart.operators.updates import merge_rows, split_for_merge, update_from
from clinicmart.plans.activity.facts import get_latest_extracts
from clinicmart.sources.monthly import MonthlyTable, RowCountsByMonth
from clinicmart.sources.scratch import snapshot, snapshot_scope
from clinicmart.sources.store import Output, PublishedTable, Store
from clinicmart.sources.warehouse import Source, Warehouse

# Columns for which the source system takes precedence over the warehouse.
AGE_COLUMNS = ("age_at_activity", "dob")
CORRECTED_COLUMNS = ("site_code", *AGE_COLUMNS, "gp_code")


def repair_activity(
    spark: SparkSession, source: Source, *, output: Output = None
) -> DataFrame:
    """Apply the listed site code, GP, age and birth date corrections to the activity table in one rewrite.

    The ``site_patch`` and ``gp_patch`` lists supply new codes. For patients in the ``age_patient`` list,
    age and birth date come from each row's latest extract. Publishes the full table as ``patient_activity``,
    preserving any monthly partitioning, and returns its correctable columns.
    """
    published = run_repair(Warehouse(spark, source), Store(spark, output)).read()
    return published.select("unique_id", "hospital", *CORRECTED_COLUMNS)


def run_repair(
    warehouse: Warehouse, store: Store, tag: str | None = None
) -> PublishedTable:
    """Publish the corrected activity. For a monthly table read from the same store, rewrite only changed months."""
    target = warehouse.target_in(store, "patient_activity")
    source_table = warehouse.published("patient_activity")
    if (
        source_table
        and source_table.path == target.path
        and isinstance(target, MonthlyTable)
    ):
        repair_months(warehouse, target, tag)
    elif not target.has(tag):
        with snapshot_scope():
            extracts = _get_correction_extracts(warehouse)
            target.replace(
                _apply_corrections(
                    warehouse, extracts, warehouse.as_stored("patient_activity")
                ),
                tag,
            )
    return target


def repair_months(
    warehouse: Warehouse, table: MonthlyTable, tag: str | None = None
) -> RowCountsByMonth | None:
    """Apply the warehouse's corrections to an activity table, rewriting only the monthly partitions that change.

    Return the number of changed rows per month, or None if this repair was already published.
    """
    if table.has(tag):
        return None
    with snapshot_scope():
        # Snapshot the extracts because they are read twice: to find the affected months and to rewrite them.
        extracts = snapshot(
            _get_correction_extracts(warehouse).select(
                "unique_id", "extract_id", *AGE_COLUMNS
            )
        )
        return table.update(
            partial(_apply_corrections, warehouse, extracts), CORRECTED_COLUMNS, tag
        )


def _get_correction_extracts(warehouse: Warehouse) -> DataFrame:
    return warehouse.codes.keep_listed(
        warehouse.table("source_activity"), "age_patient", "patient_id"
    )


def _apply_corrections(
    warehouse: Warehouse, extracts: DataFrame, activity: DataFrame
) -> DataFrame:
    codes = warehouse.codes
    patched = codes.patch(activity, "site_patch", "site_code", by="hospital")
    patched = codes.patch(patched, "gp_patch", "gp_code", by="unique_id")
    return update_from(
        patched, extracts, ["unique_id"], AGE_COLUMNS, prefer=[desc("extract_id")]
    )


def merge_source_extracts(
    spark: SparkSession, source: Source, *, output: Output = None
) -> DataFrame:
    """Upsert the latest extracts into the activity table and return the merge action for each row.

    Matched rows are updated with the extract's age and birth date, and unmatched extracts are inserted.
    The merged, deduplicated table is published as ``patient_activity``.
    """
    warehouse = Warehouse(spark, source)
    output_columns = ["unique_id", "patient_id", "hospital", *AGE_COLUMNS]
    activity = warehouse.as_stored("patient_activity")
    extracts = get_latest_extracts(warehouse.table("source_activity")).select(
        *output_columns
    )
    target = warehouse.target_in(Store(spark, output), "patient_activity")
    with snapshot_scope():
        affected, changes, unchanged = split_for_merge(
            activity, extracts, ["unique_id"], AGE_COLUMNS
        )
        merged = merge_rows(
            deduplicate_by_key(affected, ["unique_id"]),
            changes,
            ["unique_id"],
            AGE_COLUMNS,
            "merge_action",
        )
        merged = merged.unionByName(
            unchanged.withColumn("merge_action", lit("unchanged"))
        )
        # Write merge_action with the rows so the merge runs only once. It is excluded from the published schema.
        parts = [target.write_part(merged)]
    target.publish(activity.schema, parts)
    return target.read_parts(parts, merged.schema).select(
        *output_columns, "merge_action"
    )


def age_dob_drift(spark: SparkSession, source: Source) -> DataFrame:
    """List the patients whose age or birth date differs from the latest extract, as input to the next repair.

    ``would_erase`` counts the rows in which the repair would overwrite a value with null.
    """
    warehouse = Warehouse(spark, source)
    extracts = get_latest_extracts(warehouse.table("source_activity"))
    extracts = extracts.select("unique_id", struct(*AGE_COLUMNS).alias("new"))
    overwrites_with_null = any_of(
        isnull(f"new.{name}") & isnotnull(name) for name in AGE_COLUMNS
    )
    return (
        deduplicate_by_key(warehouse.table("patient_activity"), ["unique_id"])
        .join(extracts, "unique_id")
        .groupBy(*fold_columns("patient_id"))
        .agg(
            count("*").alias("rows_compared"),
            count_if(is_distinct_from("age_at_activity", "new.age_at_activity")).alias(
                "age_differences"
            ),
            count_if(is_distinct_from("dob", "new.dob")).alias("dob_differences"),
            count_if(overwrites_with_null).alias("would_erase"),
        )
        .filter(col("age_differences") + col("dob_differences") > 0)
    )
