"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, current_timestamp, struct


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, in the batch where it first appears. The query must run in update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Partial aggregation combines them before
    the shuffle, so each input partition sends one row per key. In a stream, ``current_timestamp`` is the batch
    timestamp and is stable across retries, so a key is new if its first-seen and last-seen timestamps are equal.
    """
    timestamped = stream.select(
        key,
        struct(*stream.columns).alias("_row"),
        current_timestamp().alias("_seen_at"),
    )
    is_new = F.min("_seen_at") == F.max("_seen_at")
    aggregated = timestamped.groupBy(key).agg(
        any_value("_row").alias("_row"), is_new.alias("_is_new")
    )
    return aggregated.filter("_is_new").select("_row.*")
