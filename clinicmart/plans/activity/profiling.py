"""Data profiling queries on the activity table for warehouse operators."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
)

from clinicmart.functions.coding import first_match
from clinicmart.functions.columns import sums
from clinicmart.functions.text import fold, normalise_key
from clinicmart.operators.ranking import preview_latest
from clinicmart.sources.warehouse import Source, Warehouse

JOIN_COLUMNS = ("patient_id", "hospital", "site_code", "postcode", "activity")

# Columns with a code list of the same name, mapped to the normaliser used to match values to its labels.
DIMENSIONS = {"hospital": fold, "activity": fold, "postcode": normalise_key}

# Pre-aggregate sketches into this many groups so that no task receives one from every input partition.
_MERGE_GROUPS = 256


def latest_activity_preview(
    spark: SparkSession, source: Source, *, rows: int = 100
) -> DataFrame:
    """Preview the most recently loaded distinct activity rows."""
    activity = Warehouse(spark, source).table("patient_activity")
    projected = activity.select(
        "unique_id", "patient_id", "activity_date", "activity", "hospital", "loaded_at"
    )
    return preview_latest(
        projected,
        rows,
        "unique_id",
        "loaded_at",
        [desc("activity_date")],
        "row_position",
    )


def unlisted_activity_values(spark: SparkSession, source: Source) -> DataFrame:
    """List the hospitals, activities and postcodes in the activity table that are missing from their code lists.

    Rows with an unlisted hospital are silently dropped from the yearly return; other unlisted values
    leave rows unclassified. The first and last dates show whether a value is new or no longer in use.
    """
    warehouse = Warehouse(spark, source)
    keys = ["list_name", "value"]
    value_counts = (
        warehouse.table("patient_activity")
        .withColumns({name: normalise(name) for name, normalise in DIMENSIONS.items()})
        .unpivot("activity_date", list(DIMENSIONS), *keys)
        .filter(isnotnull("value"))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            F.min("activity_date").alias("first_date"),
            F.max("activity_date").alias("last_date"),
        )
    )
    label = first_match(
        (col("list_name") == name, normalise("label"))
        for name, normalise in DIMENSIONS.items()
    )
    return value_counts.join(
        warehouse.table("lookup_codes").withColumn("value", label), keys, "left_anti"
    )


def approx_heavy_keys(
    spark: SparkSession,
    source: Source,
    *,
    columns: tuple[str, ...] = JOIN_COLUMNS,
    share: float = 0.01
) -> DataFrame:
    """Detect hot keys and placeholder values in the join columns, in one pass and without shuffling rows.

    Every value in at least ``share`` of the rows is returned, and none below half that threshold. The
    sketches are sized to keep the error in each count within a tenth of the threshold.
    """
    max_tracked = lit(math.ceil(30 / share))
    top_k = lit(math.ceil(2 / share))
    activity = Warehouse(spark, source).table("patient_activity")
    partial_sketches = (
        activity.withColumn(
            "merge_group", pmod(spark_partition_id(), lit(_MERGE_GROUPS))
        )
        .groupBy("merge_group")
        .agg(
            count("*").alias("table_rows"),
            *(
                call_function("approx_top_k_accumulate", fold(name), max_tracked).alias(
                    name
                )
                for name in columns
            ),
        )
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    return (
        partial_sketches.unpivot("table_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            *sums("table_rows"),
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "frequent"
            ),
        )
        .select(
            "table_rows",
            "column_name",
            inline("frequent").alias("key_value", "estimated_rows"),
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= col("table_rows") * (0.75 * share))
        )
        .drop("table_rows")
    )
