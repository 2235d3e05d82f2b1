"""k-means clustering of embeddings, using integer arithmetic so that results do not depend on partitioning.

Vectors are materialised once with their distances to a few fixed pivots, which ``ptolemy`` uses to prune centroids
without computing exact distances. Each iteration scans that table once and each task emits only per-cluster partial
sums, so vectors are never shuffled and only centroid data is collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    floor,
    forall,
    greatest,
    lit,
    posexplode,
    raise_error,
    sha2,
    transform,
    when,
)

from clinicmart.functions.columns import quoted
from clinicmart.llm.ptolemy import NearestCentroids, Pivots
from clinicmart.llm.rows import pack_row, unpack_row
from clinicmart.llm.workers import ship_library
from clinicmart.sources.scratch import Snapshot, snapshot

_NEAREST_SCHEMA = "cluster int, distance bigint, exact_checks int"
_WIDE_DECIMAL_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class ClusteringResult:
    """The result of ``cluster_vectors``.

    ``members`` contains the clustered rows with their ``cluster``, squared ``distance`` to the centroid, and number
    of exact distance computations (``exact_checks``). ``clusters`` contains one row per ``cluster`` with its
    ``centroid``, ``size`` and ``inertia`` (the sum of its members' squared distances).
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    df: DataFrame,
    dimensions: int,
    *,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
    pivots: int = 6,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
) -> ClusteringResult:
    """Cluster vectors with exactly ``dimensions`` finite components, dropping all other rows.

    Each component x is quantised to floor(``scale`` * x). The initial centroids are the vectors with the lowest
    SHA-256 of ``<seed>:<row id>`` (null ids last, ties broken by vector), and the first ``pivots`` of them serve as
    pivots. Each iteration assigns every vector to its nearest centroid (lowest index on ties) and updates non-empty
    clusters' centroids to the floor of their mean. A final assignment follows. Pivots never affect the clustering.

    Duplicate rows count separately. Fewer vectors than ``clusters`` yield fewer clusters, and none yield empty tables.
    Output columns overwrite input columns of the same name. Scales that could overflow 64-bit distances are rejected.
    """
    if min(dimensions, clusters, pivots) < 1 or rounds < 0:
        raise ValueError(
            "Dimensions, clusters and pivots must be 1 or more, and rounds not negative"
        )
    spark = df.sparkSession
    points_df = _quantise_vectors(
        pack_row(
            df, vector=quoted(vector_col).cast("array<double>"), id=quoted(id_col)
        ),
        dimensions,
        scale,
    )
    id_hash = sha2(concat(lit(f"{seed}:"), col("id").cast("string")), 256)
    seed_rows = (
        points_df.orderBy(id_hash.asc_nulls_last(), "point")
        .limit(clusters)
        .select("point")
        .collect()
    )
    centroids = np.array(
        [row.point for row in seed_rows] or [[0] * dimensions], np.int64
    )
    fixed_pivots = Pivots(centroids[:pivots])

    def compute_distances(batch: pa.Array) -> pa.Array:
        return _to_list_array(fixed_pivots.distances(_to_matrix(batch)))

    ship_library(spark)
    cached = Snapshot.take(
        points_df.select(
            "row",
            "point",
            arrow_udf(compute_distances, "array<double>")("point").alias("to"),
        )
    )
    for _ in range(rounds):
        centroids = _update_centroids(cached.rows, fixed_pivots, centroids)
    members_df = snapshot(_assign_clusters(cached.rows, fixed_pivots, centroids))
    cached.release()
    return ClusteringResult(
        unpack_row(members_df, *NearestCentroids._fields),
        _summarise_clusters(spark, centroids[: len(seed_rows)], members_df),
    )


def _quantise_vectors(df: DataFrame, dimensions: int, scale: int) -> DataFrame:
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_df = df.filter((array_size("vector") == dimensions) & is_finite)
    max_abs = greatest(array_max("vector"), -array_min("vector")) * scale
    range_error = raise_error(
        lit(f"A vector is too large for exact distances at scale {scale}")
    )
    point = transform("vector", lambda x: floor(x * scale).cast("int"))
    return valid_df.withColumn(
        "point",
        when(max_abs < math.isqrt(2**60 // dimensions), point).otherwise(range_error),
    )


def _update_centroids(
    points_df: DataFrame, pivots: Pivots, centroids: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def sum_by_cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for batch in batches:
            points = _to_matrix(batch["point"])
            assignments = pivots.nearest(
                points, _to_matrix(batch["to"]), centroids
            ).cluster
            np.add.at(sums, assignments, points.astype(np.int64))
            sizes += np.bincount(assignments, minlength=len(centroids))
        non_empty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cluster": non_empty,
                "size": sizes[non_empty],
                "sums": _to_list_array(sums[non_empty]),
            }
        )

    partial_df = points_df.select("point", "to").mapInArrow(
        sum_by_cluster, "cluster bigint, size bigint, sums array<bigint>"
    )
    totals_df = (
        partial_df.select(
            "cluster", "size", posexplode("sums").alias("dimension", "sum")
        )
        .groupBy("cluster", "dimension")
        .agg(F.sum(col("sum").cast(_WIDE_DECIMAL_TYPE)), F.sum("size"))
    )
    new_centroids = centroids.copy()
    for cluster, dimension, total, size in totals_df.collect():
        new_centroids[cluster, dimension] = int(total) // size
    return new_centroids


def _assign_clusters(
    points_df: DataFrame, pivots: Pivots, centroids: np.ndarray
) -> DataFrame:
    def find_nearest(points: pa.Array, pivot_distances: pa.Array) -> pa.Array:
        nearest = pivots.nearest(
            _to_matrix(points), _to_matrix(pivot_distances), centroids
        )
        return pa.StructArray.from_arrays(nearest, NearestCentroids._fields)

    nearest_col = arrow_udf(find_nearest, _NEAREST_SCHEMA)("point", "to")
    return points_df.select("row", nearest_col.alias("nearest")).select(
        "row", "nearest.*"
    )


def _summarise_clusters(
    spark: SparkSession, centroids: np.ndarray, members_df: DataFrame
) -> DataFrame:
    table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": _to_list_array(centroids),
        }
    )
    totals_df = members_df.groupBy("cluster").agg(
        count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    return snapshot(
        spark.createDataFrame(table).join(totals_df, "cluster", "left").fillna(0)
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.reshape(-1)
    )
