"""Streaming jobs over warehouse activity and its source system extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from clinicmart.functions.columns import all_not_null, all_of, is_distinct_from, sums
from clinicmart.functions.text import fold_columns, is_yes, text_in
from clinicmart.operators.loads import upsert_totals, record_new_rows
from clinicmart.operators.products import product_join
from clinicmart.plans.activity.facts import deduplicate_activity
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse
from clinicmart.streaming.dated_table import DatedTable
from clinicmart.streaming.keyed_table import KeyedTable
from clinicmart.streaming.repeats import deduplicate_stream
from clinicmart.streaming.runner import StreamSource
from clinicmart.streaming.static_side import StaticLookup

_VISIT_KEYS = ("referral_id", "activity_date")
_TREATMENT_FLAGS = ("attended_flag", "treatment_flag", "chargeable_flag")


def stream_daily_site_activity(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    output: Output = None,
) -> DataFrame:
    """Maintain activity and income totals per hospital and day in table ``daily_site_activity``.

    Rows are deduplicated by ``unique_id``, no matter how late a duplicate arrives.
    """
    summary_table = Store(spark, output).table("daily_site_activity")

    def upsert_daily_totals(activity: DataFrame, tag: str) -> None:
        is_attended = is_yes("attended_flag")
        totals = activity.groupBy("activity_date", *fold_columns("hospital")).agg(
            count("*").alias("activities"),
            count_if(is_attended).alias("attended"),
            count_if(is_attended & is_yes("treatment_flag")).alias("treatments"),
            *sums("total_fee"),
        )
        upsert_totals(totals, summary_table, ["activity_date", "hospital"], tag)

    columns = [
        "unique_id",
        "activity_date",
        "hospital",
        "attended_flag",
        "treatment_flag",
        "total_fee",
    ]
    stream = StreamSource(
        Warehouse(spark, source),
        "patient_activity",
        landing,
        columns,
        ignores_repeats=True,
    )
    stream.process(
        lambda activity: deduplicate_stream(activity, "unique_id"),
        summary_table,
        upsert_daily_totals,
        "update",
    )
    return summary_table.read()


def stream_scan_treatment_pairs(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    output: Output = None,
) -> DataFrame:
    """Pair scans with chargeable treatments by referral and date, appending to table ``scan_treatment_pairs``.

    Each pair is written once, when its second row arrives. Earlier rows are buffered in table
    ``scans_and_treatments`` rather than in a stream-stream join, whose state for a skewed visit key could
    not be split across tasks. Each batch reads only the buffered rows for its own dates.
    """
    store = Store(spark, output)
    buffer = DatedTable(spark, store.path("scans_and_treatments"), "activity_date")
    pairs_table = store.table("scan_treatment_pairs")

    def append_pairs(batch: DataFrame, tag: str) -> None:
        batch = snapshot(batch.distinct().withColumn("batch", lit(tag)))
        dates = batch.agg(collect_set("activity_date")).first()[0]
        new_rows = record_new_rows(
            batch,
            buffer,
            ["unique_id"],
            tag,
            among=buffer.read_days(dates) if buffer.exists() else None,
        )
        pairs_table.append(
            _pair_scans_with_treatments(new_rows, buffer.read_days(dates)), tag
        )

    columns = ["unique_id", *_VISIT_KEYS, "fee", "source_type", *_TREATMENT_FLAGS]
    stream = StreamSource(
        Warehouse(spark, source),
        "patient_activity",
        landing,
        columns,
        ignores_repeats=True,
    )
    stream.process(_label_scans_and_treatments, pairs_table, append_pairs)
    return pairs_table.read()


def _label_scans_and_treatments(activity: DataFrame) -> DataFrame:
    """Return scans and treatments with an ``is_scan`` flag. A row that is both appears twice."""
    is_scan = text_in("source_type", "Ultrasound")
    is_treatment = all_of(map(is_yes, _TREATMENT_FLAGS))
    scan_flags = array(when(is_scan, True), when(is_treatment, False))
    labelled = activity.select(
        "unique_id", *_VISIT_KEYS, "fee", explode(scan_flags).alias("is_scan")
    )
    return labelled.filter(all_not_null(*_VISIT_KEYS, "is_scan"))


def _pair_scans_with_treatments(
    new_rows: DataFrame, buffered_rows: DataFrame
) -> DataFrame:
    """Join new rows to all rows received so far. If both sides are new, only the scan side emits the pair."""
    is_scan = col("is_scan")
    partner = struct("unique_id", "fee", "batch").alias("partner")
    candidates = buffered_rows.select(
        *_VISIT_KEYS, (~is_scan).alias("is_scan"), partner
    )
    should_emit = is_distinct_from("unique_id", "partner.unique_id") & (
        is_scan | is_distinct_from("batch", "partner.batch")
    )
    matched = product_join([new_rows, candidates], [*_VISIT_KEYS, "is_scan"]).filter(
        should_emit
    )

    def build_pair_columns(name: str) -> list[Column]:
        left = col(name)
        right = col(f"partner.{name}")
        scan = when(is_scan, left).otherwise(right)
        treatment = when(is_scan, right).otherwise(left)
        return [scan.alias(f"scan_{name}"), treatment.alias(f"treatment_{name}")]

    return matched.select(
        *build_pair_columns("unique_id"), *_VISIT_KEYS, *build_pair_columns("fee")
    )


def stream_age_repairs(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    output: Output = None,
) -> DataFrame:
    """Maintain table ``age_repairs`` with activity rows whose latest extract has a different age or birth date.

    A correction is deleted when a newer extract matches the warehouse.
    """
    warehouse = Warehouse(spark, source)
    store = Store(spark, output)
    corrections = KeyedTable(store.table("age_repairs"), ["unique_id"])

    def get_latest_extracts(extracts: DataFrame) -> DataFrame:
        return extracts.groupBy("unique_id").agg(
            F.max("extract_id").alias("extract_id"),
            max_by("age_at_activity", "extract_id").alias("new_age"),
            max_by("dob", "extract_id").alias("new_dob"),
        )

    def upsert_corrections(extracts: DataFrame, tag: str) -> None:
        joined = lookup.join(extracts).select(
            "unique_id", "extract_id", "old_age", "new_age", "old_dob", "new_dob"
        )
        is_unchanged = ~is_distinct_from("old_age", "new_age") & ~is_distinct_from(
            "old_dob", "new_dob"
        )
        corrections.upsert(joined, tag, delete=is_unchanged)

    old_values = [col("age_at_activity").alias("old_age"), col("dob").alias("old_dob")]
    columns = ["extract_id", "unique_id", "age_at_activity", "dob"]
    stream = StreamSource(
        warehouse, "source_activity", landing, columns, ignores_repeats=True
    )
    with StaticLookup(
        deduplicate_activity(warehouse.table("patient_activity"), *old_values),
        "unique_id",
    ) as lookup:
        stream.process(
            get_latest_extracts, corrections.table, upsert_corrections, mode="update"
        )
    return corrections.read()
