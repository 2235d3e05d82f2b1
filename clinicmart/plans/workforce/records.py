"""Filters for the HR system's effective-dated employee records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from clinicmart.functions.text import contains_any, text_in
from clinicmart.operators.effective import END, START

TERMINATED = "Terminated"


def filter_by_record_type(records: DataFrame, *record_types: str) -> DataFrame:
    """Return the records matching any of the given types."""
    return records.filter(col("record_type").isin(*record_types))


def get_primary_assignments(records: DataFrame) -> DataFrame:
    """Return the primary job assignments."""
    return filter_by_record_type(records, "assignment").filter("is_primary")


def get_open_terminations(records: DataFrame) -> DataFrame:
    """Return the terminations that have not been end-dated by a rehire."""
    return filter_by_record_type(records, "status").filter(
        text_in("status_name", TERMINATED) & isnull(END)
    )


def get_approved_absences(records: DataFrame) -> DataFrame:
    """Return the approved absences. Unlike other record types, their end is exclusive."""
    return filter_by_record_type(records, "absence").filter(
        text_in("status_name", "Approved")
    )


def get_sickness_absences(records: DataFrame) -> DataFrame:
    """Return the approved sickness absences with a positive duration."""
    return get_approved_absences(records).filter(
        contains_any("pay_code_name", "sick") & (col(START) < col(END))
    )
