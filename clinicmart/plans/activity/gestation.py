"""Gestation at treatment, by year and intervention type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, get, isnotnull, lpad, percentile_approx

from clinicmart.functions.dates import format_weeks_days
from clinicmart.functions.text import fold_columns, is_yes, text_in
from clinicmart.operators.aggregates import pivot_average
from clinicmart.sources.warehouse import Source, Warehouse

# Maps each report column to its intervention type.
INTERVENTIONS = {
    "telemedicine": "Telemedicine",
    "ma_treatment": "MA Treatment",
    "surgical": "Surgical",
}

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def average_gestation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean gestation at treatment by year, pivoted by intervention, in weeks and whole days."""
    year = lpad(F.year("activity_date").cast("string"), 4, "0").alias("activity_year")
    treatments = _get_treatments(Warehouse(spark, source))
    means = pivot_average(
        treatments, [year], "intervention_type", INTERVENTIONS, "gestation_days"
    )
    return means.withColumns({name: format_weeks_days(name) for name in INTERVENTIONS})


def approx_gestation_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate percentiles of gestation at treatment by year and intervention.

    The relative rank error of each percentile is at most ``1 / accuracy``.
    """
    stats = (
        _get_treatments(Warehouse(spark, source))
        .filter(isnotnull("gestation_days"))
        .groupBy(
            F.year("activity_date").alias("activity_year"),
            *fold_columns("intervention_type")
        )
        .agg(
            count("*").alias("treatments"),
            percentile_approx(
                "gestation_days", list(PERCENTILES.values()), accuracy
            ).alias("estimates"),
        )
    )
    return stats.withColumns(
        {name: get("estimates", i) for i, name in enumerate(PERCENTILES)}
    ).drop("estimates")


def _get_treatments(warehouse: Warehouse) -> DataFrame:
    treatments = warehouse.table("patient_activity").filter(
        is_yes("treatment_flag") & text_in("service_name", "TOP")
    )
    return warehouse.codes.look_up(
        treatments, "activity", "activity", intervention_type="intervention_type"
    )
