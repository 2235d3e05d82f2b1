"""Point-in-time staff roster, contact details and length of service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, least, lit, when

from clinicmart.defaults import AS_OF
from clinicmart.functions.dates import date_literal, service_years, service_ymd
from clinicmart.functions.text import fold, contains_any
from clinicmart.operators.effective import effective_join
from clinicmart.operators.joins import lookup_by_foreign_key, skew_join
from clinicmart.plans.workforce.records import (
    filter_by_record_type,
    get_open_terminations,
    get_primary_assignments,
)
from clinicmart.sources.warehouse import Source, Warehouse


def staff_roster_as_of(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Build the roster from each employee's status, manager and primary assignment effective on ``as_of``.

    Employees missing any of the three are excluded. Overlapping record versions produce multiple rows.
    """
    warehouse = Warehouse(spark, source)
    employees = warehouse.table("employees")
    records = warehouse.table("employee_records")
    details = {
        "status": (
            filter_by_record_type(records, "status"),
            ["status_name", "group_name", "weekly_hours"],
        ),
        "manager": (filter_by_record_type(records, "manager"), ["manager_id"]),
        "assignment": (
            get_primary_assignments(records),
            ["job_name", "location_name", "site", "fte"],
        ),
    }
    join_specs = [
        (versions, [col("record_id").alias(f"{record_type}_record_id"), *columns])
        for record_type, (versions, columns) in details.items()
    ]
    roster = effective_join(
        employees.select("employee_id", "display_name"),
        join_specs,
        ["employee_id"],
        as_of,
    )
    return lookup_by_foreign_key(
        roster, "manager_id", employees, "employee_id", manager_name="display_name"
    ).select(
        "employee_id",
        *(f"{record_type}_record_id" for record_type in details),
        "display_name",
        "status_name",
        "group_name",
        col("weekly_hours").try_cast("decimal(10,2)"),
        "manager_name",
        "job_name",
        "location_name",
        "site",
        col("fte").try_cast("decimal(10,2)"),
    )


def staff_contact_details(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    work_domain: str = "work.example",
) -> DataFrame:
    """Return every combination of an employee's address, personal e-mail and identity document valid on ``as_of``.

    All employees are retained, with nulls for any missing details.
    """
    warehouse = Warehouse(spark, source)
    records = warehouse.table("employee_records")
    is_personal = ~col("is_system") & ~contains_any("detail", f"@{work_domain}")
    details = {
        "address": filter_by_record_type(records, "address"),
        "personal_email": filter_by_record_type(records, "contact").filter(is_personal),
        "identification": filter_by_record_type(records, "identification").filter(
            ~contains_any("detail", "legacy")
        ),
    }
    join_specs = [
        (versions, [col("detail").alias(name)]) for name, versions in details.items()
    ]
    employees = warehouse.table("employees").select("employee_id")
    return effective_join(employees, join_specs, ["employee_id"], as_of, optional=True)


def length_of_service(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Calculate length of service up to ``as_of``, capped at the termination date for open terminations."""
    warehouse = Warehouse(spark, source)
    terminated = (
        get_open_terminations(warehouse.table("employee_records"))
        .select("employee_id")
        .distinct()
    )
    as_of_date = date_literal(as_of)
    employees = (
        warehouse.table("employees")
        .join(terminated.withColumn("terminated", lit(True)), "employee_id", "left")
        .withColumn(
            "service_end",
            least(when(col("terminated"), col("termination_date")), as_of_date),
        )
    )
    years, months, days = service_ymd("hire_date", "service_end")
    return employees.select(
        "employee_id",
        "service_end",
        service_years("hire_date", "service_end").alias("service_years"),
        years.alias("whole_years"),
        months.alias("extra_months"),
        days.alias("extra_days"),
    )


def merge_employee_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Replace superseded employee numbers using the ``number_merge`` list, so rehires count once in headcount.

    ``numbers_held`` is the count of distinct numbers each employee still has after the merge.
    """
    warehouse = Warehouse(spark, source)
    number_col = "employee_number"
    statuses = filter_by_record_type(
        warehouse.table("employee_records"), "status"
    ).select("record_id", "employee_id", number_col)
    replacements = warehouse.codes.replacements(
        statuses, "number_merge", number_col, "merged_number"
    )
    merged = skew_join(statuses, replacements, [number_col], "left")
    merged = merged.withColumn("merged_number", coalesce("merged_number", number_col))
    number_counts = merged.groupBy("employee_id").agg(
        count_distinct(fold("merged_number")).alias("numbers_held")
    )
    return skew_join(merged.distinct(), number_counts, ["employee_id"])
