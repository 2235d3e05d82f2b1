"""Demographic profiles for patient records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    struct,
    transform,
    when,
)

from clinicmart.functions.text import (
    blank_to_null,
    fold,
    normalise_key,
    normalize_name,
    text_in,
)
from clinicmart.operators.joins import skew_join
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.plans.identity.clusters import find_linked_records
from clinicmart.plans.identity.duplicates import (
    has_valid_birth_date,
    has_valid_patient_number,
    has_valid_postcode,
)
from clinicmart.plans.patients import DUMMY_FORENAME, DUMMY_SURNAME, patient_numbers
from clinicmart.sources.warehouse import Warehouse

_ACTIVITY_ATTRIBUTES = ("dob", "postcode", "ethnicity")
PROFILE_ATTRIBUTES = ("forename", "surname", *_ACTIVITY_ATTRIBUTES)


def build_patient_profiles(warehouse: Warehouse) -> DataFrame:
    """Return the ``person_key`` and cleaned ``PROFILE_ATTRIBUTES`` per ``patient_key``; placeholders become null."""
    patients = warehouse.table("patients")

    def clean_name(column: str, placeholder: str) -> Column:
        return when(
            ~text_in(column, placeholder), blank_to_null(normalize_name(column))
        ).alias(column)

    return (
        patients.join(
            _get_most_frequent_attributes(
                patients, warehouse.table("patient_activity")
            ),
            "patient_key",
            "left",
        )
        .join(find_linked_records(patients), "patient_key", "left")
        .select(
            "patient_key",
            coalesce("person_key", "patient_key").alias("person_key"),
            clean_name("forename", DUMMY_FORENAME),
            clean_name("surname", DUMMY_SURNAME),
            *_ACTIVITY_ATTRIBUTES,
        )
    )


def _get_most_frequent_attributes(
    patients: DataFrame, activity: DataFrame
) -> DataFrame:
    """Return the most frequent value of each activity attribute per record, excluding merged patient numbers."""
    cleaned_columns = {
        "patient_id": blank_to_null(fold("patient_id")),
        "dob": when(has_valid_birth_date(), col("dob").cast("string")),
        "postcode": when(has_valid_postcode(), normalise_key("postcode")),
        "ethnicity": blank_to_null(fold("ethnicity")),
    }
    value_counts = (
        activity.filter(has_valid_patient_number())
        .withColumns(cleaned_columns)
        .unpivot("patient_id", list(_ACTIVITY_ATTRIBUTES), "detail", "value")
        .filter(isnotnull("value"))
        .groupBy("patient_id", "detail", "value")
        .count()
    )
    top_values = top_n_per_key(
        value_counts, ["patient_id", "detail"], [desc("count"), "value"]
    )
    patient_ids = explode(transform(patient_numbers(include_merged=False), fold)).alias(
        "patient_id"
    )

    def most_frequent_value(attribute: str) -> Column:
        return F.max(when(col("detail") == attribute, struct("count", "value")))[
            "value"
        ].alias(attribute)

    candidates = skew_join(
        patients.select("patient_key", patient_ids), top_values, ["patient_id"]
    )
    return candidates.groupBy("patient_key").agg(
        *map(most_frequent_value, _ACTIVITY_ATTRIBUTES)
    )
