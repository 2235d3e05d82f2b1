"""Incremental feed that notifies IT of upcoming leavers, so that accounts are closed in time.

Each employee is reported by only one run. The ``leaver_ledger`` table tracks who has been reported, and
the ``leaver_feed`` table holds the rows delivered to IT.
"""

from datetime import date, datetime, time, timedelta
from functools import reduce
from itertools import dropwhile, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
)

from clinicmart.defaults import AS_OF
from clinicmart.functions.dates import (
    Period,
    date_of,
    date_literal,
    ceil_to_date,
    timestamp_ntz_literal,
)
from clinicmart.functions.text import contains_any, replace_text
from clinicmart.operators.effective import END, START, is_effective_on, effective_join
from clinicmart.operators.joins import (
    lookup_by_foreign_key,
    prefilter_by_keys,
    skew_join,
)
from clinicmart.operators.loads import record_new_rows, filter_new_rows
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.operators.updates import delete_where
from clinicmart.plans.workforce.records import (
    filter_by_record_type,
    get_open_terminations,
    get_primary_assignments,
)
from clinicmart.sources.scratch import snapshot, snapshot_scope
from clinicmart.sources.store import Output, PublishedTable, Store
from clinicmart.sources.warehouse import Source, Warehouse

NOTICE_DAYS = 7
LEDGER = "leaver_ledger"
FEED = "leaver_feed"
REBUILT_LEDGER = "rebuilt_leaver_ledger"
LEDGER_SCHEMA = """
    employee_id bigint, first_name string, last_name string, display_name string, description string, office string,
    e_mail string, job_title string, department string, company string, manager string, leaver_date date,
    leaving_type string, created_at timestamp_ntz
"""

BACKFILL_PERIOD = Period(date(2024, 1, 1), AS_OF)


def leaver_nightly_delivery(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    run_time: datetime | None = None,
    redeliver: bool = False,
    output: Output = None,
) -> DataFrame:
    """Run the leaver feed once against the ledger in ``output``, and return only the rows this run delivers to IT.

    Completed days are not delivered again. ``redeliver`` skips the run and returns the batch containing that day's rows.
    """
    store = Store(spark, output)
    if not redeliver:
        return run_leaver_feed(Warehouse(spark, source), store, as_of, run_time)
    feed = store.table(FEED)
    candidate_tags = dropwhile(
        lambda tag: not tag.startswith(str(as_of)), store.table(LEDGER).tags()
    )
    delivery_tag = next(filter(feed.has, candidate_tags), None)
    if delivery_tag is None:
        raise ValueError(f"The leavers of {as_of} have not been delivered yet")
    return feed.appended_by(delivery_tag)


def leaver_feed(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    run_time: datetime | None = None,
    nights: int = 2,
    output: Output = None,
) -> DataFrame:
    """Run the leaver feed for the ``nights`` days ending on ``as_of``, skipping completed days, and return the ledger.

    New rows are timestamped with ``run_time``, which defaults to 00:00 on each run date.
    """
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    for run_date in Period(as_of - timedelta(nights - 1), as_of).days():
        run_leaver_feed(warehouse, store, run_date, run_time)
    return store.table(LEDGER).read()


def run_leaver_feed(
    warehouse: Warehouse, store: Store, as_of: date, run_time: datetime | None = None
) -> DataFrame:
    """Record unreported employees who leave within a week, append them to the feed, and return the delivered batch.

    Idempotent: each day is recorded once and each row is delivered once, so rerunning a completed day at
    any time adds and returns no rows. ``run_time`` defaults to midnight.
    """
    run_time = run_time or datetime.combine(as_of, time.min)
    ledger = store.table(LEDGER)
    rebuilt_ledger = store.table(REBUILT_LEDGER)
    if not any(tag.startswith(str(as_of)) for tag in ledger.tags()):
        with snapshot_scope():
            due_notices = _get_due_leaver_notices(warehouse, as_of).withColumn(
                "created_at", timestamp_ntz_literal(run_time)
            )
            if rebuilt_ledger.exists():
                due_notices = filter_new_rows(
                    due_notices, rebuilt_ledger.read(), ["employee_id"]
                )
            record_new_rows(
                due_notices,
                ledger,
                ["employee_id"],
                f"{as_of}_{run_time:%Y%m%dT%H%M%S}",
            )
    return _deliver(ledger, store.table(FEED))


def _deliver(ledger: PublishedTable, feed: PublishedTable) -> DataFrame:
    """Append the ledger rows added since the last delivery to the feed, using the latest pending run's tag."""
    delivered_tags = set(feed.tags())
    pending_tags = list(
        takewhile(lambda tag: tag not in delivered_tags, reversed(ledger.tags()))
    )
    if not pending_tags:
        return feed.read().limit(0)
    pending_rows = reduce(DataFrame.union, map(ledger.appended_by, pending_tags)).drop(
        "employee_id", "created_at"
    )
    return feed.append(pending_rows, pending_tags[0]).appended_by(pending_tags[0])


def leaver_ledger_backfill(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = BACKFILL_PERIOD,
    output: Output = None,
) -> DataFrame:
    """Backfill the date within a period on which a daily feed would have reported each leaver.

    All dates are processed in one pass, as a termination is only reportable in the eight days up to it.
    Results are merged into ``rebuilt_leaver_ledger``, which the feed also deduplicates against. The
    earliest date per employee is kept, so periods can be backfilled in any order.
    """
    warehouse = Warehouse(spark, source)
    records = warehouse.table("employee_records").filter(isnotnull(START))
    first_day = date_literal(period.start)
    last_day = date_literal(period.end)

    notice_start = greatest(date_sub(ceil_to_date(START), NOTICE_DAYS), first_day)
    notice_end = least(date_of(START), last_day)
    candidates = (
        get_notifiable_terminations(records)
        .filter(notice_start <= notice_end)
        .withColumn("reported_on", explode(sequence(notice_start, notice_end)))
        .groupBy("employee_id", "reported_on")
        .agg(F.min(date_of(START)).alias("leaver_date"))
        .join(warehouse.table("employees"), "employee_id", "left_semi")
    )
    for required_records in (
        filter_by_record_type(records, "manager"),
        get_primary_assignments(records),
    ):
        # Only the longest interval per start date matters, so each join side has at most one row per employee and day.
        intervals = required_records.groupBy(
            "employee_id", greatest(ceil_to_date(START), first_day).alias("since")
        ).agg(F.max(least(date_of(END), last_day)).alias("until"))
        is_covered = col("reported_on").between(col("since"), col("until"))
        candidates = skew_join(
            candidates, intervals, ["employee_id"], "left_semi", where=is_covered
        )

    ledger = Store(spark, output).table(REBUILT_LEDGER)
    if ledger.exists():
        candidates = candidates.unionByName(ledger.read())
    return ledger.replace(
        top_n_per_key(candidates, ["employee_id"], ["reported_on", "leaver_date"]),
        str(period),
    ).read()


def get_notifiable_terminations(records: DataFrame) -> DataFrame:
    """Return the open terminations, excluding international staff groups."""
    return delete_where(
        get_open_terminations(records), contains_any("group_name", "International")
    )


def get_upcoming_terminations(records: DataFrame, as_of: date) -> DataFrame:
    """Return the notifiable terminations that take effect within the notice period."""
    return get_notifiable_terminations(records).filter(
        Period.days_ahead(as_of, NOTICE_DAYS).holds(START)
    )


def _get_due_leaver_notices(warehouse: Warehouse, as_of: date) -> DataFrame:
    employees = warehouse.table("employees")
    records = warehouse.table("employee_records")
    join_keys = ["employee_id"]
    # The join below scans each side more than once, so snapshot the few relevant records first.
    terminations = snapshot(
        get_upcoming_terminations(records, as_of).select(
            *join_keys, "group_name", date_of(START).alias("leaver_date")
        )
    )
    leaver_records, leaver_details = prefilter_by_keys(
        terminations.select(*join_keys), records, employees
    )
    job_columns = ["job_name", "site", "location_name"]
    effective_records = filter_by_record_type(
        leaver_records, "manager", "assignment"
    ).filter(is_effective_on(as_of))
    effective_records = snapshot(
        effective_records.select(
            *join_keys,
            "record_type",
            START,
            END,
            "manager_id",
            "is_primary",
            *job_columns,
        )
    )
    join_specs = [
        (filter_by_record_type(effective_records, "manager"), ["manager_id"]),
        (get_primary_assignments(effective_records), job_columns),
    ]
    leavers = effective_join(terminations.distinct(), join_specs, join_keys, as_of)
    leavers = lookup_by_foreign_key(
        leavers, "manager_id", employees, "employee_id", manager="display_name"
    )
    notices = skew_join(leavers, leaver_details, join_keys).select(
        "employee_id",
        "first_name",
        "last_name",
        "display_name",
        col("job_name").alias("description"),
        col("site").alias("office"),
        col("login_name").alias("e_mail"),
        col("job_name").alias("job_title"),
        col("location_name").alias("department"),
        replace_text("group_name", " Colleague").alias("company"),
        "manager",
        "leaver_date",
        lit("Leaving Permanently").alias("leaving_type"),
    )
    return notices.distinct()
