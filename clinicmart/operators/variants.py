"""Find and enforce the dominant value of attributes that should have one value per key.

A *variant* is a key with one combination of attribute values, compared after normalising with ``fold``.
Ranking always runs on the aggregated variants rather than the input rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, isnotnull, row_number

from clinicmart.functions.text import fold
from clinicmart.operators.updates import update_from


def rank_variants(
    df: DataFrame, key: str, attributes: Sequence[str], date_col: str
) -> DataFrame:
    """Return each variant with its ``volume``, latest date and ``variant_rank``, using the spelling that sorts first.

    Variants are ranked by volume, then recency, then the attributes in the order given.
    """
    columns = [key, *attributes]
    # Pre-aggregate by raw spelling to avoid running fold() and string min() over the full table.
    spellings = df.groupBy(*columns).agg(
        count("*").alias("volume"), F.max(date_col).alias(date_col)
    )
    variants = spellings.groupBy(*map(fold, columns)).agg(
        *(F.min(name).alias(name) for name in columns),
        F.sum("volume").alias("volume"),
        F.max(date_col).alias(date_col),
    )
    window = Window.partitionBy(fold(key)).orderBy(
        desc("volume"), desc(date_col), *map(fold, attributes)
    )
    return variants.select(
        *columns, "volume", date_col, row_number().over(window).alias("variant_rank")
    )


def get_minority_variants(
    ranked: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the non-dominant variants of each non-null key, with the dominant values in ``main_`` columns."""
    window = Window.partitionBy(fold(key)).orderBy("variant_rank")
    dominant_cols = {
        f"main_{name}": first(name).over(window) for name in (*attributes, "volume")
    }
    return (
        ranked.filter(isnotnull(key))
        .withColumns(dominant_cols)
        .filter(col("variant_rank") > 1)
    )


def standardise_to_dominant(
    df: DataFrame,
    key: str,
    attributes: Sequence[str],
    date_col: str,
    is_eligible: Column,
) -> DataFrame:
    """Set all rows of a key to the dominant variant among its ``is_eligible`` rows, if those rows conflict."""
    minority = get_minority_variants(
        rank_variants(df.filter(is_eligible), key, attributes, date_col),
        key,
        attributes,
    )
    dominant = minority.select(
        fold(key).alias("_key"),
        "variant_rank",
        *(col(f"main_{name}").alias(name) for name in attributes),
    )
    keyed = df.withColumn("_key", fold(key))
    return update_from(
        keyed, dominant, ["_key"], attributes, prefer=["variant_rank"]
    ).drop("_key")
