"""Incremental loads of the month-partitioned activity table, including rows that arrive months late."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from clinicmart.functions.columns import TOTAL_TYPE
from clinicmart.functions.dates import date_literal, month_start, timestamp_ntz_literal
from clinicmart.operators.loads import filter_new_rows
from clinicmart.operators.ranking import deduplicate_by_key
from clinicmart.plans.repairs.corrections import CORRECTED_COLUMNS, repair_months
from clinicmart.sources.layouts import PARTITION_DATE_COLUMNS, MONTH
from clinicmart.sources.monthly import MonthlyTable, RowCountsByMonth
from clinicmart.sources.scratch import snapshot, snapshot_scope
from clinicmart.sources.store import Output, Part, Store
from clinicmart.sources.warehouse import Source, Warehouse

ACTIVITY_TABLE = "patient_activity"
LOAD_CUTOFFS = (date(2025, 9, 1), date(2025, 10, 1))

_LOAD_TAG = "loaded-before-"


def maintain_activity_months(
    spark: SparkSession,
    source: Source,
    *,
    cutoffs: tuple[date, ...] = LOAD_CUTOFFS,
    output: Output = None,
) -> DataFrame:
    """Load new activity into a month-partitioned table, repair it, and report the partitions each run changed.

    One incremental load runs for each of the ``cutoffs``, another loads the remaining rows, and a final run applies
    the listed corrections. Completed runs are skipped, so the job is idempotent and can be scheduled nightly.
    """
    warehouse = Warehouse(spark, source)
    table = MonthlyTable(
        spark,
        Store(spark, output).path(ACTIVITY_TABLE),
        PARTITION_DATE_COLUMNS[ACTIVITY_TABLE],
    )
    upper_bounds = [*(datetime.combine(day, time.min) for day in sorted(cutoffs)), None]
    run_tags = _run_incremental_loads(
        warehouse.as_stored(ACTIVITY_TABLE), table, upper_bounds
    )
    # The repair counts cover the full diff only if no other job has modified the table since the last load.
    unchanged_since_load = table.version() == table.version(run_tags[-1])
    run_tags.append(f"repaired-{run_tags[-1]}")
    repair_counts = repair_months(warehouse, table, run_tags[-1])
    return _build_load_report(
        table, run_tags, repair_counts if unchanged_since_load else None
    )


def load_incremental(
    activity: DataFrame, table: MonthlyTable, upper_bound: datetime | None = None
) -> str:
    """Load rows from the high watermark up to an optional, exclusive ``upper_bound``, and return the load's tag.

    The tag records the new ``loaded_at`` watermark and is committed atomically with the rows. Rows are deduplicated
    by ``unique_id``, both within the batch and against the table.
    """
    load_tags = _get_load_tags(table)
    watermark = _get_high_watermark(table)
    incoming = activity.filter(col("loaded_at") >= timestamp_ntz_literal(watermark))
    if upper_bound is None:
        (max_loaded_at,) = incoming.agg(F.max("loaded_at")).first()
        upper_bound = (
            max_loaded_at + timedelta.resolution if max_loaded_at else watermark
        )
    tag = f"{_LOAD_TAG}{upper_bound.isoformat()}"
    if load_tags and upper_bound <= watermark:
        return tag if tag in load_tags else load_tags[-1]

    with snapshot_scope():
        batch = deduplicate_by_key(
            incoming.filter(col("loaded_at") < timestamp_ntz_literal(upper_bound)),
            ["unique_id"],
        )
        table.add(
            (
                filter_new_rows(batch, table.read(), ["unique_id"])
                if table.exists()
                else batch
            ),
            tag,
        )
    return tag


def _run_incremental_loads(
    activity: DataFrame, table: MonthlyTable, upper_bounds: Sequence[datetime | None]
) -> list[str]:
    """Run one load per upper bound and return their tags. The bounds must be ascending and end with None.

    The first load backfills history. One more scan snapshots the remaining rows, partitioned by load.
    """
    run_tags = [load_incremental(activity, table, upper_bounds[0])]
    if len(upper_bounds) == 1:
        return run_tags
    loaded_at = col("loaded_at")
    load_index = sum(
        (loaded_at >= timestamp_ntz_literal(bound)).cast("int")
        for bound in upper_bounds[:-1]
    )
    with snapshot_scope():
        pending = snapshot(
            activity.filter(
                loaded_at >= timestamp_ntz_literal(_get_high_watermark(table))
            ).withColumn("_load", load_index),
            "_load",
        )
        for index, bound in enumerate(upper_bounds[1:], 1):
            run_tags.append(
                load_incremental(
                    pending.filter(col("_load") == index).drop("_load"), table, bound
                )
            )
    return run_tags


def _get_load_tags(table: MonthlyTable) -> list[str]:
    return [tag for tag in table.tags() if tag.startswith(_LOAD_TAG)]


def _get_high_watermark(table: MonthlyTable) -> datetime:
    """Return the ``loaded_at`` timestamp before which all rows have been loaded."""
    load_tags = _get_load_tags(table)
    return (
        datetime.fromisoformat(load_tags[-1].removeprefix(_LOAD_TAG))
        if load_tags
        else datetime.min
    )


def _build_load_report(
    table: MonthlyTable, run_tags: Sequence[str], repair_counts: RowCountsByMonth | None
) -> DataFrame:
    """Report each month's totals after each tagged run, and its changes since the previous run.

    For an append-only run, the changed rows are those in its new files. Otherwise the added files are diffed against
    the removed ones, unless it is the last run and ``repair_counts`` already provides its counts.
    """
    parts_by_run = [
        {part for parts in table.months(tag).values() for part in parts}
        for tag in run_tags
    ]
    rewrites = {}
    for run_no, (old, new) in enumerate(pairwise(parts_by_run), 2):
        if old - new and repair_counts and run_no == len(run_tags):
            rewrites[run_no] = _counts_to_dataframe(table.spark, repair_counts)
        elif old - new:
            rewrites[run_no] = _find_changed_rows(
                table, new - old, old - new, table.version(run_tags[run_no - 1]).schema
            )

    is_appended = col("in_new_file") & ~col("run_no").isin(list(rewrites))
    subtotals = _compute_stored_totals(table, parts_by_run).withColumn(
        "rows_changed", when(is_appended, col("row_count"))
    )
    for run_no, changes in rewrites.items():
        subtotals = subtotals.unionByName(
            changes.withColumn("run_no", lit(run_no)), allowMissingColumns=True
        )
    return subtotals.groupBy("run_no", MONTH).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("total_fee").cast(TOTAL_TYPE).alias("total_fee"),
        zeroifnull(F.sum("rows_changed")).alias("rows_changed"),
        F.max("in_new_file").alias("files_changed"),
    )


def _compute_stored_totals(
    table: MonthlyTable, parts_by_run: Sequence[set[Part]]
) -> DataFrame:
    """Compute subtotals by run and month. Each part is read once, even if several runs reference it."""
    part_groups = defaultdict(list)
    for part in set().union(*parts_by_run):
        part_groups[
            tuple(
                run_no
                for run_no, run_parts in enumerate(parts_by_run, 1)
                if part in run_parts
            )
        ].append(part)
    schema = table.version().schema
    month = month_start(table.day).alias(MONTH)
    group_dfs = (
        table.read_parts(parts, schema).select(
            month, "total_fee", lit(list(runs)).cast("array<int>").alias("runs")
        )
        for runs, parts in (part_groups or {(): []}).items()
    )
    return (
        reduce(DataFrame.union, group_dfs)
        .groupBy("runs", MONTH)
        .agg(F.count("*").alias("row_count"), F.sum("total_fee").alias("total_fee"))
        .withColumn("run_no", explode("runs"))
        .withColumn("in_new_file", ~array_contains("runs", col("run_no") - 1))
        .drop("runs")
    )


def _find_changed_rows(
    table: MonthlyTable, added: set[Part], removed: set[Part], schema: StructType
) -> DataFrame:
    diff_columns = [
        month_start(table.day).alias(MONTH),
        "unique_id",
        *CORRECTED_COLUMNS,
    ]
    new_df, old_df = (
        table.read_parts(list(parts), schema).select(*diff_columns)
        for parts in (added, removed)
    )
    return new_df.exceptAll(old_df).select(MONTH, lit(1).alias("rows_changed"))


def _counts_to_dataframe(spark: SparkSession, counts: RowCountsByMonth) -> DataFrame:
    null_date = lit(None).cast("date")
    rows = (
        struct(date_literal(month) if month else null_date, lit(count))
        for month, count in counts.items()
    )
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rows)))
        .toDF(MONTH, "rows_changed")
    )
