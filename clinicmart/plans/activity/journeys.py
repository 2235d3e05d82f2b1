"""Patient journey reports: initial contacts, referral pathways, care episodes and waiting times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    when,
)

from clinicmart.functions.columns import all_not_null, is_true, sums
from clinicmart.functions.dates import date_of, month_start
from clinicmart.functions.text import fold_columns, is_yes, text_in
from clinicmart.operators.aggregates import exact_percentiles, string_agg
from clinicmart.operators.events import number_episodes
from clinicmart.operators.joins import skew_join
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.plans.activity.facts import deduplicate_activity
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.warehouse import Source, Warehouse


def initial_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's earliest row in the full activity history. Null dates sort first."""
    activity = Warehouse(spark, source).table("patient_activity")
    contacts = activity.select(
        *fold_columns("patient_id"), "unique_id", "activity_date", "activity"
    )
    return top_n_per_key(contacts, ["patient_id"], ["activity_date", "unique_id"])


def referral_pathways(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each referral's attended activities in date order, and count the referrals with that pathway."""
    activity = Warehouse(spark, source).table("patient_activity")
    attended = activity.filter(
        is_yes("attended_flag") & all_not_null("referral_id", "activity_date")
    )
    steps = deduplicate_activity(
        attended, "referral_id", "activity_date", *fold_columns("activity")
    )
    pathways = string_agg(
        steps, ["referral_id"], "activity", ["activity_date"], " > ", "step_count"
    )
    pathways = snapshot(pathways.withColumnRenamed("activity", "pathway"))
    pathway_counts = pathways.groupBy("pathway").agg(
        count("*").alias("referrals_with_pathway")
    )
    return skew_join(pathways, pathway_counts, ["pathway"], "left")


def care_episodes(
    spark: SparkSession, source: Source, *, max_gap_days: int = 20
) -> DataFrame:
    """Group each patient's attended activity, across referrals, into episodes separated by long gaps."""
    attended = (
        Warehouse(spark, source)
        .table("patient_activity")
        .filter(is_yes("attended_flag") & all_not_null("patient_id", "activity_date"))
        .select(
            "unique_id",
            *fold_columns("patient_id"),
            "activity_date",
            "referral_id",
            "total_fee",
        )
    )
    episodes = number_episodes(
        attended, ["patient_id"], "activity_date", max_gap_days, "episode_no"
    )
    return (
        skew_join(attended.distinct(), episodes, ["patient_id", "activity_date"])
        .groupBy("patient_id", "episode_no")
        .agg(
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
            count("*").alias("activities"),
            count_distinct("referral_id").alias("referrals"),
            *sums("total_fee"),
        )
    )


def referral_to_treatment_waits(spark: SparkSession, source: Source) -> DataFrame:
    """Follow each service's monthly referrals to consultation and treatment, with exact wait percentiles.

    A wait is the days from the referral to its first attended treatment. Activity dated before its
    referral is ignored.
    """
    warehouse = Warehouse(spark, source)
    cohort_keys = ["service", "month_start"]
    referrals = warehouse.codes.decode(
        warehouse.table("referrals"), service="service_code"
    ).select(
        "referral_id",
        *fold_columns("service"),
        month_start("referred_at").alias("month_start"),
        date_of("referred_at").alias("referred_on"),
    )
    progress = _get_referral_progress(warehouse, referrals)
    wait_histogram = snapshot(
        progress.groupBy(*cohort_keys, "wait").agg(
            count_if("consulted").alias("consulted"), count("wait").alias("treated")
        )
    )
    cohort_counts = (
        referrals.select(*cohort_keys, lit(1).alias("referrals"))
        .unionByName(wait_histogram, allowMissingColumns=True)
        .groupBy(*cohort_keys)
        .agg(*sums("referrals", "consulted", "treated"))
        .fillna(0, ["consulted", "treated"])
    )
    wait_percentiles = exact_percentiles(
        wait_histogram, cohort_keys, "wait", "treated", median_wait=50, p90_wait=90
    )
    return skew_join(
        cohort_counts, wait_percentiles, cohort_keys, "left", null_safe=True
    )


def _get_referral_progress(warehouse: Warehouse, referrals: DataFrame) -> DataFrame:
    """Return consulted or treated referrals with a ``consulted`` flag and the ``wait`` in days (null if untreated)."""
    attended = warehouse.table("patient_activity").filter(is_yes("attended_flag"))
    milestones = (
        warehouse.codes.look_up(
            attended, "activity", "activity", activity_group="activity_group"
        )
        .select(
            "referral_id",
            "activity_date",
            is_true(text_in("activity_group", "Consultation")).alias("consulted"),
            is_true(is_yes("treatment_flag")).alias("treated"),
        )
        .filter(col("consulted") | col("treated"))
    )
    days_since_referral = datediff("activity_date", "referred_on")
    return (
        skew_join(
            milestones, referrals, ["referral_id"], where=days_since_referral >= 0
        )
        .groupBy(*referrals.columns)
        .agg(
            F.max("consulted").alias("consulted"),
            F.min(when(col("treated"), days_since_referral)).alias("wait"),
        )
    )
