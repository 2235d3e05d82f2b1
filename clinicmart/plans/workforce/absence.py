"""Reports on approved absences and the pay recorded during them.

A pay date matches an absence if it falls between the start and one day before the end, so an absence
shorter than a day matches no pay.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from clinicmart.functions.columns import TOTAL_TYPE, is_true, sums
from clinicmart.functions.dates import (
    Period,
    date_of,
    date_literal,
    ceil_to_date,
    shift_days,
)
from clinicmart.functions.text import fold_columns, contains_any, text_in
from clinicmart.operators.effective import END, START
from clinicmart.operators.hot_keys import HotKeys
from clinicmart.operators.intervals import (
    count_covering_intervals,
    interval_join,
    sum_over_intervals,
    merge_intervals,
)
from clinicmart.operators.joins import skew_join
from clinicmart.plans.workforce.records import (
    get_approved_absences,
    get_sickness_absences,
)
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.warehouse import Source, Warehouse

PAY_YEAR = Period(date(2025, 1, 1), date(2025, 12, 31))

_LAST_COVERED = "last_covered"
_PAY_MEASURES = ("net_hours", "rate", "pay_amount")


def worked_vs_absence(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = PAY_YEAR,
    first_name: str | None = None
) -> DataFrame:
    """Aggregate daily pay by first name and absence pay code, ordered by first name and summed rate.

    Pay outside any absence has a null pay code. Pay in overlapping absences is counted once per absence.
    """
    warehouse = Warehouse(spark, source)
    name_filter = (
        isnotnull("first_name")
        if first_name is None
        else text_in("first_name", first_name)
    )
    employee_names = (
        warehouse.table("employees")
        .filter(name_filter)
        .select("employee_id", *fold_columns("first_name"))
    )
    pay = warehouse.between("pay_summary", period.start, period.end)
    paid_rows = pay.filter((col("rate") > 0) & period.holds("pay_date"))
    daily_pay = paid_rows.groupBy("employee_id", "is_duplicate_time", "pay_date").agg(
        *sums(*_PAY_MEASURES)
    )

    # Count absences per pay code, plus a rollup across all codes under a null kind.
    pay_code_groups = array(struct(*fold_columns("pay_code_name")), lit(None))
    overlaps_period = (col(START) <= date_literal(period.end)) & (
        col(_LAST_COVERED) >= date_literal(period.start)
    )
    period_absences = _get_absence_intervals(warehouse).filter(
        overlaps_period & (col(START) <= col(_LAST_COVERED))
    )
    absences = period_absences.select(
        "employee_id", START, _LAST_COVERED, explode(pay_code_groups).alias("kind")
    )
    absence_counts = _count_absences(daily_pay, employee_names, absences)

    multiplier = when(isnotnull("kind"), col("absences")).when(col("absences") == 0, 1)
    return (
        absence_counts.filter(multiplier > 0)
        .groupBy(
            "first_name",
            "is_duplicate_time",
            "pay_date",
            col("kind.pay_code_name").alias("pay_code_name"),
        )
        .agg(
            *(
                F.sum(col(name) * multiplier).cast(TOTAL_TYPE).alias(name)
                for name in _PAY_MEASURES
            )
        )
        .orderBy("first_name", "rate", "pay_date", "is_duplicate_time", "pay_code_name")
    )


def _count_absences(
    daily_pay: DataFrame, employee_names: DataFrame, absences: DataFrame
) -> DataFrame:
    """Join daily pay to employee names and count the ``absences`` covering each day, overall and per candidate kind.

    Days before an employee's first absence or after their last get a zero count, skipping the fan-out and sort.
    """
    keys = ["employee_id", "kind"]
    spans = absences.groupBy(*keys).agg(
        F.min(START).alias("earliest"), F.max(_LAST_COVERED).alias("latest")
    )
    in_span = is_true(col("pay_date").between(col("earliest"), col("latest")))
    employee_spans = employee_names.join(spans, "employee_id", "left")
    joined = skew_join(
        daily_pay, employee_spans, ["employee_id"], where=isnull("kind") | in_span
    )
    joined = snapshot(joined.withColumn("in_span", in_span).drop("earliest", "latest"))
    in_span_days = joined.filter(col("in_span"))
    out_of_span_days = joined.filter(~col("in_span"))
    hot_keys = HotKeys.find(["employee_id"], in_span_days, absences)
    absence_counts = count_covering_intervals(
        in_span_days,
        absences,
        keys,
        "pay_date",
        START,
        _LAST_COVERED,
        "absences",
        hot_keys,
    )
    return absence_counts.unionByName(out_of_span_days.withColumn("absences", lit(0)))


def sick_pay_check(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the pay during each approved sickness absence, and flag pay during unpaid sickness."""
    warehouse = Warehouse(spark, source)
    sickness = (
        _get_absence_intervals(warehouse)
        .filter(contains_any("pay_code_name", "sick"))
        .distinct()
    )
    totals = sum_over_intervals(
        sickness,
        warehouse.table("pay_summary"),
        on=["employee_id"],
        row_id="record_id",
        at="pay_date",
        start=START,
        end=_LAST_COVERED,
        pay_rows=lit(1),
        paid_hours=col("net_hours"),
        paid_amount=col("pay_amount"),
    )
    return totals.select(
        "record_id",
        "employee_id",
        "pay_code_name",
        "pay_rows",
        col("paid_hours").cast(TOTAL_TYPE),
        col("paid_amount").cast(TOTAL_TYPE),
        (contains_any("pay_code_name", "unpaid") & (col("paid_amount") > 0)).alias(
            "paid_while_unpaid"
        ),
    )


def sickness_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each employee's overlapping and adjacent sickness absences into spells to avoid double counting."""
    sickness = (
        get_sickness_absences(Warehouse(spark, source).table("employee_records"))
        .select(
            "record_id",
            "employee_id",
            col(START).alias("spell_start"),
            col(END).alias("spell_end"),
        )
        .distinct()
    )
    spells = merge_intervals(
        sickness, ["employee_id"], "record_id", "spell_start", "spell_end", "absences"
    )
    return spells.withColumn(
        "spell_days", datediff(ceil_to_date("spell_end"), date_of("spell_start"))
    )


def shifts_during_sickness(
    spark: SparkSession, source: Source, *, period: Period | None = None
) -> DataFrame:
    """List the paid shifts that started during a sickness spell, along with the matching spell.

    A match means either the shift or the absence is wrong. A shift is paid if its amount is above 0. All
    dates are included unless a period is given. Spells never overlap, so a pay row appears at most once.
    """
    shifts = Warehouse(spark, source).table("pay_summary").filter(col("pay_amount") > 0)
    if period:
        shifts = shifts.filter(period.holds(date_of("time_start")))
    shifts = shifts.select(
        "employee_id",
        "time_entry_id",
        "time_start",
        "time_end",
        "net_hours",
        "pay_amount",
    )
    spells = sickness_spells(spark, source).select(
        "employee_id", "spell_start", "spell_end"
    )
    matched_shifts = interval_join(
        shifts, spells, ["employee_id"], "time_start", "spell_start", "spell_end"
    )
    return matched_shifts.filter(col("time_start") < col("spell_end"))


def _get_absence_intervals(warehouse: Warehouse) -> DataFrame:
    absences = get_approved_absences(warehouse.table("employee_records"))
    return absences.select(
        "record_id",
        "employee_id",
        "pay_code_name",
        START,
        shift_days(END, -1).alias(_LAST_COVERED),
    )
