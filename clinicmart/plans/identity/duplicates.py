"""Detect potential duplicate patient numbers by matching on birth date and postcode."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from clinicmart.functions.dates import date_literal
from clinicmart.functions.text import fold_columns, normalise_key, text_in
from clinicmart.operators.joins import skew_join
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.plans.patients import PLACEHOLDER_PATIENT_ID
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.sizing import materialise_for_large_join
from clinicmart.sources.warehouse import Source, Warehouse

PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def duplicate_patient_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Group patient numbers that share a birth date and postcode, and propose a survivor for each group.

    The survivor has the most activity in the group, with ties broken by latest activity and then lowest number.
    """
    match_keys = ["dob", "postcode_key"]
    activity = Warehouse(spark, source).table("patient_activity")
    valid_activity = activity.filter(
        has_valid_patient_number() & has_valid_birth_date() & has_valid_postcode()
    ).select(
        "unique_id",
        "dob",
        normalise_key("postcode").alias("postcode_key"),
        *fold_columns("patient_id"),
        "activity_date"
    )
    # Few groups contain multiple patients, and only their rows need to be deduplicated and counted.
    sizes = valid_activity.groupBy(*match_keys).agg(
        count_distinct("patient_id").alias("group_size")
    )
    matched = skew_join(
        valid_activity,
        materialise_for_large_join(sizes.filter(col("group_size") > 1), activity),
        match_keys,
    ).distinct()
    candidates = snapshot(
        matched.groupBy(*match_keys, "patient_id", "group_size").agg(
            count("*").alias("rows"), F.max("activity_date").alias("last_date")
        )
    )
    survivors = top_n_per_key(
        candidates, match_keys, [desc("rows"), desc("last_date"), "patient_id"]
    )
    survivors = survivors.select(
        *match_keys, col("patient_id").alias("keep_patient_id")
    )
    return skew_join(candidates.drop("rows", "last_date"), survivors, match_keys)


def has_valid_patient_number() -> Column:
    """Check whether an activity row has a non-placeholder patient number."""
    return ~text_in("patient_id", PLACEHOLDER_PATIENT_ID)


def has_valid_birth_date() -> Column:
    """Check whether an activity row's birth date is later than the placeholder date."""
    return col("dob") > date_literal(PLACEHOLDER_BIRTH_DATE)


def has_valid_postcode() -> Column:
    """Check whether an activity row's postcode contains a digit, to filter out free-text notes."""
    return col("postcode").rlike("[0-9]")
