"""Test-patient filters and identifier lookups for the booking system's patient records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer

from clinicmart.functions.text import text_in
from clinicmart.operators.joins import skew_join

# The identifier type for patient numbers, and the placeholder ID for activity with no known patient.
PATIENT_NUMBER_TYPE = -1905
PLACEHOLDER_PATIENT_ID = "600000000"

# The names that staff give to test records.
DUMMY_FORENAME = "DummyForename"
DUMMY_SURNAME = "DummySurname"


def is_test_patient() -> Column:
    """Return whether the forename or surname marks a test record. May be null if either name is null."""
    return text_in("forename", DUMMY_FORENAME) | text_in("surname", DUMMY_SURNAME)


def get_non_test_patients(patients: DataFrame) -> DataFrame:
    """Return the ``patient_key`` of patients whose names are both non-null and not test names."""
    return patients.filter(~is_test_patient()).select("patient_key")


def drop_test_records(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Keep only the rows that match a non-test patient."""
    return skew_join(df, get_non_test_patients(patients), ["patient_key"])


def patient_numbers(*, include_merged: bool) -> Column:
    """Return a patient's numbers in stored order. An identifier counts as merged if ``merged`` is non-null."""

    def is_patient_number(identifier: Column) -> Column:
        matches_type = identifier["id_type"] == PATIENT_NUMBER_TYPE
        return (
            matches_type
            if include_merged
            else matches_type & identifier["merged"].isNull()
        )

    return F.filter("identifiers", is_patient_number)["id_value"]


def explode_patient_numbers(
    df: DataFrame, patients: DataFrame, *extra_columns: Column, include_merged: bool
) -> DataFrame:
    """Explode each row into one per ``patient_id`` of its patient. Rows with none are kept with a null ID."""
    patient_id = explode_outer(patient_numbers(include_merged=include_merged)).alias(
        "patient_id"
    )
    return skew_join(
        df,
        patients.select("patient_key", patient_id, *extra_columns),
        ["patient_key"],
        "left",
    )
