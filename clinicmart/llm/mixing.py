"""Mix sources to target weights by Poisson resampling, using only built-in Spark expressions.

A source's sampling rate is its target size divided by its actual size. The number of copies of each document
is Poisson-distributed with that mean, which handles both downsampling and upsampling. Draws come from hashes
rather than a random number generator, so a retried task produces the same rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from clinicmart.functions.columns import ColumnOrName, as_column
from clinicmart.llm.rows import pack_row, unpack_row
from clinicmart.operators.joins import skew_join
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.sizing import materialise_for_join

# A sum of Poisson draws is a Poisson draw, so a high rate is split into draws of at most this mean.
_MEAN_PER_DRAW = 8.0
# At that mean, the probability of at least this many copies is far below double precision (2**-53).
_CDF_TERMS = 48


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: ColumnOrName | None = None,
    source: ColumnOrName = "source",
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each source has its target share of the total size, then shuffle their order.

    ``weights`` are relative, and unlisted sources are dropped. By default, a source's weight is its size to
    the power ``1 / temperature``, which upweights small sources. The expected output size is ``epochs`` times
    the input size. ``size`` defaults to the UTF-8 byte length of ``text``; a token count also works well.

    Adds the source's ``target_share`` and ``rate``, a ``copy`` number that distinguishes a document's copies,
    and the ``shuffle_key`` the result is sorted by. Existing columns with these names are overwritten.

    A null source is treated as its own source, null or negative sizes count as 0, and sources with a total size
    of 0 are dropped. Rows with the same ``doc_id`` and ``text`` each get the same copies. Long texts are copied
    in full, at the same rate as any other. Empty input gives empty output.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights finite and not negative"
        )
    packed_df = pack_row(
        docs,
        source=as_column(source).cast("string"),
        size=greatest(
            (octet_length("text") if size is None else as_column(size)).cast("bigint"),
            lit(0),
        ),
        identity=xxhash64(lit(seed), "doc_id", "text"),
    )
    with_rates_df = skew_join(
        packed_df,
        materialise_for_join(
            _compute_sampling_rates(packed_df, weights, temperature, epochs)
        ),
        ["source"],
        null_safe=True,
    )

    draws_df = with_rates_df.withColumn(
        "draw", explode(sequence(lit(0), col("draws") - 1))
    )
    draws_df = draws_df.withColumn(
        "uniform", shiftrightunsigned(xxhash64("identity", "draw"), 11) / 2.0**53
    )
    # Inverse transform sampling: the copy count is the number of CDF values at or below the uniform draw.
    cdf_prefix = F.filter("cdf", lambda probability: probability <= col("uniform"))
    copies_df = draws_df.select(
        "*", posexplode(cdf_prefix).alias("step", "probability")
    )
    copies_df = copies_df.withColumn("copy", col("draw") * _CDF_TERMS + col("step"))
    copies_df = copies_df.withColumn("shuffle_key", xxhash64("copy", "identity"))
    return _sort_by_hash(
        unpack_row(copies_df, "target_share", "rate", "copy", "shuffle_key"),
        "shuffle_key",
    )


def _compute_sampling_rates(
    df: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Compute each source's ``target_share``, ``rate``, number of ``draws`` per document, and per-draw ``cdf``."""
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    sizes_df = df.groupBy("source").agg(F.sum("size").alias("size"))
    sources_df = snapshot(sizes_df.filter(col("size") > 0).withColumn("weight", weight))
    total_size, total_weight = sources_df.agg(F.sum("size"), F.sum("weight")).first()
    return (
        sources_df.filter(col("weight") > 0)
        .withColumn("target_share", col("weight") / (total_weight or 1.0))
        .withColumn(
            "rate", col("target_share") * (epochs * (total_size or 0)) / col("size")
        )
        .withColumn("draws", floor(col("rate") / _MEAN_PER_DRAW) + 1)
        .select(
            "source",
            "target_share",
            "rate",
            "draws",
            _poisson_cdf(col("rate") / col("draws")).alias("cdf"),
        )
    )


def _poisson_cdf(mean: Column) -> Column:
    """Return an array of the Poisson CDF evaluated at 0, 1, ..., ``_CDF_TERMS - 1``."""
    factorials = array(*(lit(float(math.factorial(k))) for k in range(1, _CDF_TERMS)))

    def append_term(cdf: Column, factorial: Column) -> Column:
        return array_append(
            cdf, element_at(cdf, -1) + exp(-mean) * F.pow(mean, F.size(cdf)) / factorial
        )

    return aggregate(factorials, array(exp(-mean)), append_term)


def _sort_by_hash(df: DataFrame, key: str) -> DataFrame:
    """Sort globally by a uniform 64-bit key. Its range bounds are known, avoiding the ``orderBy`` sampling pass."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = shiftright((shiftright(key, 32) + 2**31) * num_partitions, 32)
    return df.repartitionById(
        num_partitions, partition_id.cast("int")
    ).sortWithinPartitions(key)
