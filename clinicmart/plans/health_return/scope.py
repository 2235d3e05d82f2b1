"""Filters that select the activity in scope for the health return."""

from pyspark.sql import Column, DataFrame

from clinicmart.functions.dates import Period
from clinicmart.functions.text import text_in
from clinicmart.sources.warehouse import Warehouse

# Source types whose rows are not appointments.
NON_APPOINTMENT_TYPES = ("Medication", "Pathology", "HIV & Syphilis")


def get_activity_in_scope(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return attended activity at the group's own sites during the period. Duplicates are retained."""
    period_activity = warehouse.between("patient_activity", period.start, period.end)
    attended = warehouse.codes.keep_listed(
        period_activity, "attended_status", "appointment_status"
    )
    return with_own_site(warehouse, attended).filter("own_site").drop("own_site")


def with_own_site(warehouse: Warehouse, activity: DataFrame) -> DataFrame:
    """Add the ``own_site`` flag, which is false for external hospitals and null for unmapped ones."""
    enriched = warehouse.codes.look_up(
        activity, "hospital", "hospital", own_site="mapped"
    )
    return enriched.withColumn("own_site", ~text_in("own_site", "External"))


def is_medication() -> Column:
    """Check whether a row is a prescription."""
    return text_in("source_type", "Medication")


def is_appointment() -> Column:
    """Check whether a row comes from an appointment rather than a prescription or laboratory test."""
    return ~text_in("source_type", *NON_APPOINTMENT_TYPES)
