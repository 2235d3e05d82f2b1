"""Income for invoicing: by commissioner and contract, and by cost centre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    isnotnull,
    isnull,
    lit,
)

from clinicmart.functions.columns import TOTAL_TYPE, sums
from clinicmart.functions.dates import month_start
from clinicmart.functions.text import fold_columns, is_yes
from clinicmart.operators.ranking import deduplicate_by_key
from clinicmart.plans.activity.facts import get_latest_extracts, deduplicate_activity
from clinicmart.sources.warehouse import Source, Warehouse


def invoice_cost_centres(
    spark: SparkSession, source: Source, *, key_list: str = "invoice_key"
) -> DataFrame:
    """Return the hospital and cost centre of every extract whose invoice is in the given code list."""
    warehouse = Warehouse(spark, source)
    extracts = warehouse.table("source_activity").select(
        "invoice_id", "hospital", "cost_centre"
    )
    return warehouse.codes.keep_listed(extracts, key_list, "invoice_id")


def contract_income_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate attended, chargeable activity by commissioner, contract and month, with subtotals.

    ``total_level`` is the number of rolled-up columns, which distinguishes subtotals from groups with null keys.
    """
    keys = ["commissioner", "eligibility_contract", "month_start"]
    fee_cols = ["fee", "mff", "total_fee"]
    activity = Warehouse(spark, source).table("patient_activity")
    chargeable = deduplicate_activity(
        activity.filter(is_yes("attended_flag") & is_yes("chargeable_flag")),
        *fold_columns("commissioner", "eligibility_contract"),
        month_start("activity_date").alias("month_start"),
        *fee_cols,
    )
    # Pre-aggregate to monthly totals, because a rollup replicates its input once per level.
    monthly = chargeable.groupBy(*keys).agg(
        count("*").alias("activities"), *sums(*fee_cols)
    )
    totals = monthly.rollup(*keys).agg(
        bit_count(grouping_id()).alias("total_level"), *sums("activities", *fee_cols)
    )
    return totals.select(
        "total_level",
        *keys,
        "activities",
        *(col(name).cast(TOTAL_TYPE) for name in fee_cols),
    )


def cost_centre_income(spark: SparkSession, source: Source) -> DataFrame:
    """Sum fees by the cost centre of each row's latest extract, and count invoice lines with no matching activity."""
    warehouse = Warehouse(spark, source)
    invoice_lines = get_latest_extracts(warehouse.table("source_activity")).filter(
        isnotnull("invoice_id")
    )
    fees = deduplicate_by_key(
        warehouse.table("patient_activity"), ["unique_id"]
    ).select("unique_id", "total_fee")
    return (
        invoice_lines.join(fees.withColumn("matched", lit(True)), "unique_id", "left")
        .groupBy(*fold_columns("hospital", "cost_centre"))
        .agg(
            count("*").alias("invoice_lines"),
            count_if(isnull("matched")).alias("unmatched_lines"),
            *sums("total_fee"),
        )
    )
