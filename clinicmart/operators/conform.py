"""Conform staged rows, whose dates and timestamps are strings, to the target table's schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import typeof, when
from pyspark.sql.types import (
    DateType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from clinicmart.functions.columns import any_of, quoted
from clinicmart.functions.dates import parse_instant, parse_timestamp


def temporal_columns(schema: StructType) -> list[str]:
    """Return the names of the date and timestamp columns."""
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, DateType | TimestampNTZType | TimestampType)
    ]


def require_columns(staged_df: DataFrame, schema: StructType) -> None:
    """Raise ``ValueError`` if the staged data is missing any schema column. Names match case-insensitively."""
    available = {name.lower() for name in staged_df.columns}
    missing = [name for name in schema.names if name.lower() not in available]
    if missing:
        raise ValueError(f"Staging lacks the target's columns {', '.join(missing)}")


def parse_temporal_column(field: StructField) -> Column:
    """Parse a staged column as a timestamp, timezone-aware if the target is; null if null or unparseable."""
    staged_col = quoted(field.name)
    if not isinstance(field.dataType, TimestampType):
        return parse_timestamp(staged_col.cast("string"))
    # Casting an already timezone-aware timestamp to string would lose its time zone.
    is_instant = typeof(staged_col) == "timestamp"
    return when(is_instant, staged_col.try_cast(field.dataType)).otherwise(
        parse_instant(staged_col.cast("string"))
    )


def has_unparseable_date(schema: StructType) -> Column:
    """Check whether a staged row has a non-null, unparseable value in any of the schema's temporal columns."""
    return any_of(
        quoted(name).isNotNull() & parse_temporal_column(schema[name]).isNull()
        for name in temporal_columns(schema)
    )


def conform_to_schema(staged_df: DataFrame, schema: StructType) -> DataFrame:
    """Select columns by name in schema order and cast them to the target types, dropping any others.

    Strings may include a zone offset only for timezone-aware timestamp columns, which preserve the instant.
    Unparseable dates become null, so filter those rows out with ``has_unparseable_date`` first.
    """
    require_columns(staged_df, schema)
    temporal_cols = temporal_columns(schema)

    def conform_column(field: StructField) -> Column:
        value = (
            parse_temporal_column(field)
            if field.name in temporal_cols
            else quoted(field.name)
        )
        return value.cast(field.dataType).alias(field.name)

    return staged_df.select(*map(conform_column, schema))
