"""Merge linked patient records into a single surviving record per person."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from clinicmart.functions.columns import quoted
from clinicmart.functions.text import fold, text_in
from clinicmart.operators.joins import lookup_by_foreign_key
from clinicmart.plans.identity.clusters import find_linked_records
from clinicmart.plans.patients import DUMMY_FORENAME, DUMMY_SURNAME
from clinicmart.sources.scratch import snapshot_scope
from clinicmart.sources.sizing import materialise_for_join
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse

RETIRED_KEYS_TABLE = "retired_patient_keys"

# Maps each table with a patient foreign key to its row count column in the summary.
_DEPENDENT_TABLES = {
    "referrals": "referrals",
    "bookings": "bookings",
    "internal_requests": "requests",
}
_DUMMY_NAMES = {"forename": DUMMY_FORENAME, "surname": DUMMY_SURNAME}


def merge_patient_records(
    spark: SparkSession, source: Source, *, output: Output = None
) -> DataFrame:
    """Merge each person's linked records, remap foreign keys to the survivor, and return per-patient counts.

    The record with the lowest key survives, with the latest non-placeholder names and all distinct identifiers.
    Patients, referrals, bookings, requests and ``retired_patient_keys`` are published atomically, so readers never
    see a key retired in only some tables. Null and unmatched keys are left unchanged.
    """
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    with snapshot_scope():
        patients = warehouse.as_stored("patients")
        key_mapping = _build_retired_key_mapping(patients, store)
        merged = {
            name: _remap_foreign_key(
                warehouse.as_stored(name), "patient_key", key_mapping
            )
            for name in _DEPENDENT_TABLES
        }
        merged["patients"] = _build_surviving_records(patients, key_mapping)
        targets = {warehouse.target_in(store, name): df for name, df in merged.items()}
        store.replace_together(
            {**targets, store.table(RETIRED_KEYS_TABLE): key_mapping}
        )
    return _summarise_merged_patients(warehouse.overlaid(store))


def _build_retired_key_mapping(patients: DataFrame, store: Store) -> DataFrame:
    """Map each ``patient_key`` retired by this merge or a previous one to its surviving ``person_key``."""
    key_mapping = materialise_for_join(
        find_linked_records(patients).filter(col("patient_key") != col("person_key"))
    )
    if not store.table(RETIRED_KEYS_TABLE).exists():
        return key_mapping
    prior_mapping = (
        store.table(RETIRED_KEYS_TABLE)
        .read()
        .join(patients, "patient_key", "left_anti")
    )
    return materialise_for_join(
        key_mapping.unionByName(
            _remap_foreign_key(prior_mapping, "person_key", key_mapping)
        )
    )


def _remap_foreign_key(df: DataFrame, column: str, key_mapping: DataFrame) -> DataFrame:
    joined = lookup_by_foreign_key(
        df, column, key_mapping, "patient_key", _survivor="person_key"
    )
    return joined.withColumn(column, coalesce("_survivor", column)).drop("_survivor")


def _build_surviving_records(patients: DataFrame, key_mapping: DataFrame) -> DataFrame:
    def get_latest_valid_name(column: str) -> Column:
        return max_by(
            column, when(~text_in(column, "", _DUMMY_NAMES[column]), col("record"))
        ).alias(f"_{column}")

    records = patients.select(
        "patient_key", col("patient_key").alias("record"), *_DUMMY_NAMES, "identifiers"
    )
    records = _remap_foreign_key(records, "patient_key", key_mapping)
    names = records.groupBy("patient_key").agg(
        *map(get_latest_valid_name, _DUMMY_NAMES)
    )
    identifiers = (
        records.select("patient_key", inline("identifiers"))
        .filter(isnotnull("id_type") & (fold("id_value") != ""))
        .groupBy("patient_key", "id_type", fold("id_value"))
        .agg(
            F.min("id_value").alias("id_value"),
            when(F.max("merged"), True).alias("merged"),
        )
        .groupBy("patient_key")
        .agg(
            sort_array(collect_list(struct("id_type", "id_value", "merged"))).alias(
                "_identifiers"
            )
        )
    )
    updates = {name: coalesce(f"_{name}", name) for name in _DUMMY_NAMES}
    survivors = patients.join(names, "patient_key").join(
        identifiers, "patient_key", "left"
    )
    survivors = survivors.withColumns(
        {**updates, "identifiers": coalesce("_identifiers", array())}
    )
    return survivors.select(*map(quoted, patients.columns))


def _summarise_merged_patients(warehouse: Warehouse) -> DataFrame:
    tagged_dfs = (
        warehouse.table(name).select("patient_key", lit(name).alias("table"))
        for name in _DEPENDENT_TABLES
    )
    agg_exprs = [
        count_if(col("table") == name).alias(count_col)
        for name, count_col in _DEPENDENT_TABLES.items()
    ]
    counts = reduce(DataFrame.union, tagged_dfs).groupBy("patient_key").agg(*agg_exprs)
    patients = warehouse.table("patients").join(counts, "patient_key", "left")
    return patients.select(
        "patient_key",
        *_DUMMY_NAMES,
        array_size("identifiers").cast("bigint").alias("identifiers_held"),
        array_size(array_compact("identifiers.merged"))
        .cast("bigint")
        .alias("identifiers_merged"),
        *(
            zeroifnull(count_col).alias(count_col)
            for count_col in _DEPENDENT_TABLES.values()
        ),
    )
