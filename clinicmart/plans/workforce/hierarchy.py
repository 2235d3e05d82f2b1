"""Management hierarchy reports that handle arbitrary depth and cycles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnull, lit, zeroifnull

from clinicmart.defaults import AS_OF
from clinicmart.functions.columns import is_true
from clinicmart.functions.dates import Period, date_literal
from clinicmart.operators.effective import get_effective_versions
from clinicmart.operators.graphs import find_roots, aggregate_subtrees
from clinicmart.operators.joins import skew_join
from clinicmart.plans.workforce.leavers import NOTICE_DAYS
from clinicmart.plans.workforce.records import filter_by_record_type
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.warehouse import Source, Warehouse


def management_chain(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Find the root and depth of each employee's management chain, and flag chains that lead to a cycle."""
    chains = find_roots(
        _get_reporting_lines(Warehouse(spark, source), as_of).select("node", "parent")
    )
    return chains.select(
        "node", "parent", "root", col("depth").cast("int"), isnull("root")
    ).toDF("employee_id", "manager_id", "top_id", "depth", "loops")


def manager_span(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF
) -> DataFrame:
    """Count each employee's direct reports, total reports, and reports at any level who leave within a week."""
    is_leaving = is_true(
        Period.days_ahead(as_of, NOTICE_DAYS).holds("termination_date")
    ).cast("bigint")
    employees = _get_reporting_lines(Warehouse(spark, source), as_of)
    employees = snapshot(
        employees.select(
            "node", "parent", lit(1).alias("heads"), is_leaving.alias("leaving")
        )
    )
    subtree_totals = aggregate_subtrees(employees, ["heads", "leaving"]).toDF(
        "node", "all_heads", "all_leaving"
    )
    direct_reports = (
        employees.filter(col("parent") != col("node"))
        .groupBy(col("parent").alias("node"))
        .count()
    )
    return (
        employees.join(subtree_totals, "node")
        .join(direct_reports, "node", "left")
        .select(
            col("node").alias("employee_id"),
            zeroifnull("count").alias("direct_reports"),
            (col("all_heads") - col("heads")).alias("total_reports"),
            (col("all_leaving") - col("leaving")).alias("leavers_below"),
        )
    )


def _get_reporting_lines(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return each employee as a ``node`` whose ``parent`` is their manager, or null if that is not a known employee."""
    employees = warehouse.table("employees").withColumnRenamed("employee_id", "node")
    records = filter_by_record_type(warehouse.table("employee_records"), "manager")
    effective_records = get_effective_versions(
        records, ["employee_id"], "record_id", array(date_literal(as_of)), "day"
    )
    edges = effective_records.select("employee_id", "manager_id").toDF("node", "parent")
    return employees.join(
        skew_join(
            edges, employees.select("node").toDF("parent"), ["parent"], "left_semi"
        ),
        "node",
        "left",
    )
