"""Historical HR reports: employment history, monthly headcount, sickness rates and effective date validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    last_day,
    lead,
    least,
    lit,
    nullif,
    sequence,
    transform,
    when,
)

from clinicmart.defaults import AS_OF
from clinicmart.functions.coding import first_match
from clinicmart.functions.columns import is_distinct_from, is_true, sums
from clinicmart.functions.dates import (
    Period,
    date_of,
    date_literal,
    ceil_to_date,
    month_index,
    month_start,
)
from clinicmart.functions.text import fold_columns, text_in
from clinicmart.operators.effective import END, START, day_spans, get_effective_versions
from clinicmart.operators.sequences import Sequences
from clinicmart.operators.timelines import FIRST_DAY, LAST_DAY, overlay_spans
from clinicmart.plans.workforce.records import (
    TERMINATED,
    filter_by_record_type,
    get_primary_assignments,
    get_sickness_absences,
)
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse

HEADCOUNT_PERIOD = Period(date(2024, 1, 1), date(2025, 9, 30))

# Record types that should have exactly one effective record per employee, in addition to the primary assignment.
SINGLE_VALUED_TYPES = ("status", "manager", "address")


def employment_history(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, output: Output = None
) -> DataFrame:
    """Publish status, manager and primary assignment as non-overlapping periods (SCD type 2) in ``employment_history``.

    A new period starts whenever a value changes, and ``valid_to`` is null for periods that reach ``as_of``.
    Where records overlap, the latest start takes precedence. Days without a status are excluded.
    """
    records = Warehouse(spark, source).table("employee_records")
    period = Period(date.min, as_of)
    timeline_specs = [
        (
            filter_by_record_type(records, "status"),
            [*fold_columns("status_name", "group_name"), "weekly_hours"],
        ),
        (filter_by_record_type(records, "manager"), ["manager_id"]),
        (get_primary_assignments(records), [*fold_columns("job_name", "site"), "fte"]),
    ]
    timelines = [
        day_spans(versions, "record_id", period, "employee_id", *columns)
        for versions, columns in timeline_specs
    ]
    history = overlay_spans(timelines, ["employee_id"]).withColumn(
        LAST_DAY, nullif(LAST_DAY, date_literal(as_of))
    )
    history = history.withColumnsRenamed(
        {FIRST_DAY: "valid_from", LAST_DAY: "valid_to"}
    )
    return Store(spark, output).table("employment_history").replace(history).read()


def sickness_absence_rates(
    spark: SparkSession, source: Source, *, period: Period = HEADCOUNT_PERIOD
) -> DataFrame:
    """Report the share of employed days lost to sickness per site and month, allowing for joiners, movers and leavers.

    Each day is attributed to that day's primary assignment site. A partial day of sickness counts as a sick day.
    """
    records = Warehouse(spark, source).table("employee_records")
    whole_day_bounds = {
        START: date_of(START).cast("timestamp_ntz"),
        END: date_sub(ceil_to_date(END), 1),
    }
    timeline_specs = [
        (
            filter_by_record_type(records, "status"),
            (~text_in("status_name", TERMINATED)).alias("employed"),
        ),
        (get_primary_assignments(records), *fold_columns("site")),
        (
            get_sickness_absences(records).withColumns(whole_day_bounds),
            lit(True).alias("sick"),
        ),
    ]
    timelines = [
        day_spans(versions, "record_id", period, "employee_id", column)
        for versions, column in timeline_specs
    ]

    month_offsets = sequence(lit(0), month_index(LAST_DAY) - month_index(FIRST_DAY))
    month_starts = transform(
        month_offsets, lambda offset: add_months(month_start(FIRST_DAY), offset)
    )
    overlap_days = (
        datediff(
            least(LAST_DAY, last_day("month_start")), greatest(FIRST_DAY, "month_start")
        )
        + 1
    )
    return (
        overlay_spans(timelines, ["employee_id"])
        .filter("employed")
        .withColumn("month_start", explode(month_starts))
        .groupBy("month_start", "site", "employee_id")
        .agg(
            F.sum(overlap_days).alias("employed_days"),
            F.sum(when(col("sick"), overlap_days).otherwise(0)).alias("sick_days"),
        )
        .groupBy("month_start", "site")
        .agg(
            count("*").alias("staff"),
            count_if(col("sick_days") > 0).alias("staff_sick"),
            *sums("employed_days", "sick_days"),
        )
        .withColumn("sickness_rate", col("sick_days") / col("employed_days"))
    )


def monthly_headcount(
    spark: SparkSession, source: Source, *, period: Period = HEADCOUNT_PERIOD
) -> DataFrame:
    """Report headcount, contracted hours, joiners and leavers per staff group at each month end in a period.

    Joiners and leavers are identified by comparing with the previous month end. Leavers are counted in
    their group as of that previous month end.
    """
    first_month = month_start(date_literal(period.start))
    last_month = month_start(date_literal(period.end))
    month_ends = transform(
        sequence(add_months(first_month, -1), last_month, expr("INTERVAL 1 MONTH")),
        last_day,
    )
    statuses = filter_by_record_type(
        Warehouse(spark, source).table("employee_records"), "status"
    )
    effective_statuses = get_effective_versions(
        statuses, ["employee_id"], "record_id", month_ends, "month_end"
    )

    employee_window = Window.partitionBy("employee_id").orderBy("month_end")
    prev_month_end, next_month_end = (
        last_day(add_months("month_end", offset)) for offset in (-1, 1)
    )
    employed = effective_statuses.filter(
        ~text_in("status_name", TERMINATED)
    ).withColumns(
        {
            "joined": is_distinct_from(
                lag("month_end").over(employee_window), prev_month_end
            ),
            "gone_by": when(
                is_distinct_from(
                    lead("month_end").over(employee_window), next_month_end
                ),
                next_month_end,
            ),
        }
    )
    in_headcount = col("counted_as") == "month_end"
    return (
        employed.unpivot(
            ["group_name", "weekly_hours", "joined"],
            ["month_end", "gone_by"],
            "counted_as",
            "counted_on",
        )
        .filter(period.holds("counted_on"))
        .groupBy(col("counted_on").alias("month_end"), *fold_columns("group_name"))
        .agg(
            count_if(in_headcount).alias("headcount"),
            F.sum(when(in_headcount, col("weekly_hours"))).alias("weekly_hours"),
            count_if(in_headcount & col("joined")).alias("joiners"),
            count_if(~in_headcount).alias("leavers"),
        )
    )


def effective_date_overlaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the overlaps, gaps and invalid date ranges that duplicate or drop employees in reports.

    Each record is compared, by date, with the latest end among the employee's earlier records of its type.
    """
    records = Warehouse(spark, source).table("employee_records")
    keys = ["employee_id", "record_type"]
    periods = (
        filter_by_record_type(records, *SINGLE_VALUED_TYPES)
        .unionByName(get_primary_assignments(records))
        .select(
            "record_id",
            *keys,
            date_of(START).alias("first_day"),
            date_of(END).alias("last_day"),
        )
        .distinct()
    )
    is_invalid = isnull("first_day") | is_true(col("last_day") < col("first_day"))
    with_prior_coverage = Sequences.of(
        periods, keys, ["first_day", "record_id"]
    ).max_before(
        covered_until=when(~is_invalid, col("last_day")),
        any_open=~is_invalid & isnull("last_day"),
    )
    days_between = datediff("first_day", "covered_until") - 1
    issue = first_match(
        [
            (is_invalid, "invalid"),
            (col("any_open") | (days_between < 0), "overlap"),
            (days_between > 0, "gap"),
        ]
    )
    flagged = (
        with_prior_coverage.to_frame()
        .withColumn("issue", issue)
        .filter(isnotnull("issue"))
    )
    return flagged.select(
        "record_id",
        *keys,
        "issue",
        when(col("issue") == "gap", days_between).alias("gap_days"),
    )
