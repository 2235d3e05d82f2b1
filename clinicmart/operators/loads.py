"""Incremental loads into published tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from clinicmart.functions.dates import date_literal
from clinicmart.operators.joins import anti_join, prefilter_by_keys, skew_join
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.sizing import is_small
from clinicmart.sources.store import Part, PublishedTable


def parts_before(
    table: PublishedTable, initial_df: DataFrame, day_column: str, cutoff: date
) -> list[Part]:
    """Return unpublished parts containing the table's rows whose date is null or before the cutoff.

    This is the delete step of a rolling reload. ``initial_df`` is used if the table has never been
    published. Retained rows are marked as finalised up to the cutoff, so later reloads skip them,
    apart from occasional compaction, and rewrite only the open window.
    """
    parts = table.parts()
    finalised_parts = [
        part for part in parts if part.note and date.fromisoformat(part.note) <= cutoff
    ]
    open_parts = [part for part in parts if part not in finalised_parts]
    df = table.read_parts(open_parts, table.version().schema) if parts else initial_df
    retained_df = df.filter(
        isnull(day_column) | (col(day_column) < date_literal(cutoff))
    )
    return table.compact(
        [*finalised_parts, table.write_part(retained_df, note=cutoff.isoformat())],
        retained_df.schema,
    )


def record_new_rows(
    df: DataFrame,
    table: PublishedTable,
    keys: Sequence[str],
    tag: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Append the rows whose key is not yet in the table, and return the appended rows.

    The result is read back from the table, so it always matches what was written. The call is idempotent:
    repeating a tag appends nothing and returns the same rows, so a failed delivery can be retried.
    ``among`` optionally limits the key lookup to the subset of the table that could contain the keys.
    """
    if table.exists() and not table.has(tag):
        df = filter_new_rows(df, table.read() if among is None else among, keys)
    return table.append(df, tag).appended_by(tag)


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, a materialised table.

    A large table is prefiltered, so little more than the matching keys is shuffled.
    """
    existing_df = existing_df.select(*keys)
    if is_small(existing_df):
        return skew_join(df, existing_df, keys, "left_anti")
    df = snapshot(df)
    return anti_join(df, *prefilter_by_keys(df.select(*keys), existing_df), keys)


def upsert_totals(
    totals: DataFrame, table: PublishedTable, keys: Sequence[str], tag: str
) -> None:
    """Upsert a batch's totals into a summary table, summing every non-key column."""
    combined = totals.unionByName(table.read()) if table.exists() else totals
    aggregations = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in totals.dtypes
        if name not in keys
    ]
    table.replace(combined.groupBy(*keys).agg(*aggregations), tag)
