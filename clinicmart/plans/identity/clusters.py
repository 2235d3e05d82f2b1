"""Deterministic record linkage: cluster patient records by shared identifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, inline, lit

from clinicmart.functions.text import fold_columns
from clinicmart.operators.graphs import connected_components, build_star_edges
from clinicmart.operators.joins import skew_join
from clinicmart.sources.warehouse import Source, Warehouse


def patient_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster patient records that are linked, directly or transitively, by shared or merged identifiers.

    Each cluster represents one person and uses its lowest patient key as the ``person_key``.
    """
    patients = Warehouse(spark, source).table("patients")
    linked = find_linked_records(patients)
    cluster_sizes = linked.groupBy("person_key").agg(count("*").alias("cluster_size"))
    return patients.join(
        skew_join(linked, cluster_sizes, ["person_key"]), "patient_key", "left"
    ).select(
        "patient_key",
        coalesce("person_key", "patient_key").alias("person_key"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def find_linked_records(patients: DataFrame) -> DataFrame:
    """Map each ``patient_key`` that shares an identifier with another record to its ``person_key``."""
    identifiers = (
        patients.select("patient_key", inline("identifiers"))
        .select("patient_key", "id_type", *fold_columns("id_value"))
        .filter(col("id_value") != "")
    )
    edges = build_star_edges(
        identifiers, ["id_type", "id_value"], "patient_key", "first_holder"
    )
    return connected_components(edges, "patient_key", "first_holder").toDF(
        "patient_key", "person_key"
    )
