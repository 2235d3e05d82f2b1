"""Effective-dated records, valid from ``effective_start`` to ``effective_end`` inclusive. A null end is open-ended."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    struct,
)

from clinicmart.functions.columns import ColumnOrName
from clinicmart.functions.dates import Period, date_of, date_literal, ceil_to_date
from clinicmart.operators.joins import skew_join
from clinicmart.operators.products import product_join
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.operators.timelines import FIRST_DAY, LAST_DAY, PRECEDENCE

START, END = "effective_start", "effective_end"


def is_effective_on(as_of_date: date | Column) -> Column:
    """Check whether a record is effective at 00:00 on the given date."""
    as_of_date = (
        date_literal(as_of_date) if isinstance(as_of_date, date) else as_of_date
    )
    return (col(START) <= as_of_date) & (isnull(END) | (col(END) >= as_of_date))


def effective_join(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[ColumnOrName]]],
    on: Sequence[str],
    as_of_date: date,
    *,
    optional: bool = False,
) -> DataFrame:
    """Join columns from every version effective on ``as_of_date``, for each (versions, columns) pair in ``lookups``.

    Overlapping versions fan out rows unless all their added columns are equal. A row with no
    match in one of the lookups is dropped, or kept with nulls if ``optional`` is true.
    """
    effective_dfs = [
        versions.filter(is_effective_on(as_of_date)).select(*on, *columns)
        for versions, columns in lookups
    ]
    join_inputs = [df, *(versions.distinct() for versions in effective_dfs)]
    return product_join(
        join_inputs, on, "left" if optional else "inner", bounds=[df, *effective_dfs]
    )


def day_spans(
    versions: DataFrame, row_id: str, period: Period, *columns: ColumnOrName
) -> DataFrame:
    """Build a layer for ``overlay_spans`` from each version's effective date range, clipped to ``period``.

    When versions overlap, the latest start takes precedence, then the highest ``row_id``.
    """
    return versions.filter(isnotnull(START)).select(
        greatest(ceil_to_date(START), date_literal(period.start)).alias(FIRST_DAY),
        least(date_of(END), date_literal(period.end)).alias(LAST_DAY),
        struct(START, row_id).alias(PRECEDENCE),
        *columns,
    )


def get_effective_versions(
    versions: DataFrame, keys: Sequence[str], row_id: str, dates: Column, date_col: str
) -> DataFrame:
    """Return each key's effective version for every date in the ``dates`` array, with the date in ``date_col``.

    When versions overlap, the latest start takes precedence, then the highest ``row_id``.
    """
    candidates = versions.withColumn(date_col, explode(dates)).filter(
        is_effective_on(col(date_col))
    )
    return top_n_per_key(candidates, [*keys, date_col], [desc(START), desc(row_id)])


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    date_col: str,
    row_id: str,
    span: tuple[Column, Column],
    columns: Sequence[str],
) -> DataFrame:
    """Left join columns from the version effective on each row's date. ``df`` must have one row per key and date.

    ``span`` gives the first and last candidate dates that a version covers. Versions with the same span are
    deduplicated by precedence before the join, so each key has at most one version per span.
    """
    precedence = [desc(START), desc(row_id)]
    first_date = col("_first")
    last_date = col("_last")
    spans = versions.filter(isnotnull(START)).withColumns(
        {"_first": span[0], "_last": span[1]}
    )
    spans = top_n_per_key(
        spans.filter(first_date <= last_date), [*on, first_date, last_date], precedence
    )
    spans = spans.select(*on, first_date, last_date, START, row_id, *columns)
    candidates = skew_join(
        df, spans, on, "left", where=col(date_col).between(first_date, last_date)
    )
    return top_n_per_key(candidates, [*on, date_col], precedence).select(
        *df.columns, *columns
    )
