"""Patient counts by area of residence and by hospital."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from clinicmart.functions.columns import all_not_null
from clinicmart.functions.dates import month_start
from clinicmart.functions.text import fold, fold_columns, is_yes
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.plans.activity.facts import with_residence, deduplicate_activity
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse

# 2^14 registers keep an HLL sketch under 17 kB and its standard error under 1%.
_SKETCH_BITS = 14


def activity_by_area(spark: SparkSession, source: Source) -> DataFrame:
    """Count treatments and patients by local authority, with each area's top hospital by treatment volume."""
    warehouse = Warehouse(spark, source)
    treatments = warehouse.table("patient_activity").filter(
        is_yes("attended_flag") & is_yes("treatment_flag")
    )
    deduplicated = deduplicate_activity(
        with_residence(treatments, warehouse.codes),
        "local_authority",
        "activity_date",
        *fold_columns("patient_id", "hospital")
    )
    area_counts = deduplicated.groupBy("local_authority").agg(
        count("*").alias("treatments"), count_distinct("patient_id").alias("patients")
    )
    hospital_counts = deduplicated.groupBy(
        "local_authority", col("hospital").alias("main_hospital")
    ).agg(count("hospital").alias("volume"), F.max("activity_date").alias("last_date"))
    top_hospitals = top_n_per_key(
        hospital_counts,
        ["local_authority"],
        [desc("volume"), desc("last_date"), "main_hospital"],
    )
    return area_counts.join(
        top_hospitals.select("local_authority", "main_hospital"),
        "local_authority",
        "left",
    )


def approx_distinct_patients(
    spark: SparkSession, source: Source, *, output: Output = None
) -> DataFrame:
    """Estimate the distinct patients seen per hospital and month, per hospital, and overall.

    Distinct counts are not additive, but HLL sketches can be merged. One sketch per hospital and month is
    written to ``patient_sketches``, and all estimates are rolled up from it without rescanning the activity.
    """
    activity = Warehouse(spark, source).table("patient_activity")
    activity = activity.filter(
        is_yes("attended_flag")
        & all_not_null("patient_id", "hospital", "activity_date")
    )
    # Hash the id because HLL sketches ignore empty strings.
    monthly_sketches = activity.groupBy(
        *fold_columns("hospital"), month_start("activity_date").alias("month_start")
    ).agg(hll_sketch_agg(xxhash64(fold("patient_id")), _SKETCH_BITS).alias("sketch"))
    sketches = (
        Store(spark, output).table("patient_sketches").replace(monthly_sketches).read()
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.rollup("hospital", "month_start").agg(estimate.alias("patients"))
