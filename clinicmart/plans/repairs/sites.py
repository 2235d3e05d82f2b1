"""Audits and repairs for hospitals whose activity is recorded under more than one site code or type."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from clinicmart.functions.text import fold_columns, text_in
from clinicmart.operators.variants import (
    get_minority_variants,
    rank_variants,
    standardise_to_dominant,
)
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse

SITE_ATTRIBUTES = ("site_code", "hospital_type")


def site_code_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the combinations of site code and type recorded for each hospital by volume, then recency."""
    eligible_activity = (
        Warehouse(spark, source).table("patient_activity").filter(_has_known_type())
    )
    return rank_variants(
        eligible_activity, "hospital", SITE_ATTRIBUTES, "activity_date"
    ).select(
        "hospital",
        "hospital_type",
        "site_code",
        "volume",
        col("activity_date").alias("last_activity_date"),
        "variant_rank",
    )


def minority_site_variants(spark: SparkSession, source: Source) -> DataFrame:
    """List each hospital's minority site codes and types alongside the dominant variant, as candidates for repair."""
    return get_minority_variants(
        site_code_audit(spark, source), "hospital", SITE_ATTRIBUTES
    ).select(
        *fold_columns("hospital", "hospital_type", "site_code"),
        "volume",
        "last_activity_date",
        *fold_columns("main_site_code", "main_hospital_type"),
        "main_volume",
        (col("main_volume") - col("volume")).alias("volume_difference"),
    )


def standardise_site_codes(
    spark: SparkSession, source: Source, *, output: Output = None
) -> DataFrame:
    """Rewrite all rows of a hospital with conflicting site codes to its dominant code and type.

    Publishes the full table as ``patient_activity`` and returns its site columns.
    """
    warehouse = Warehouse(spark, source)
    activity = warehouse.as_stored("patient_activity")
    standardised = standardise_to_dominant(
        activity, "hospital", SITE_ATTRIBUTES, "activity_date", _has_known_type()
    )
    published = (
        warehouse.target_in(Store(spark, output), "patient_activity")
        .replace(standardised)
        .read()
    )
    return published.select("unique_id", "hospital", "hospital_type", "site_code")


def _has_known_type() -> Column:
    return ~text_in("hospital_type", "Other")
