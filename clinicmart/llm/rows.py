"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from clinicmart.functions.columns import quoted
from clinicmart.operators.joins import anti_join


def pack_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add the working columns."""
    row = struct(*map(quoted, df.columns)).alias("row")
    return df.select(
        row, *(column.alias(name) for name, column in working_cols.items())
    )


def unpack_row(df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the input columns and append the named working columns, replacing any with the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row").getField(name).alias(name) for name in input_cols), *added_cols
    )


def document_key(*extra_cols: str) -> Column:
    """Build a compact join key from ``doc_id`` and a hash of ``text`` and ``extra_cols``.

    The key also works for null and duplicate ids.
    """
    return struct("doc_id", xxhash64("text", *map(quoted, extra_cols)).alias("digest"))


def without(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join the documents against the ``key`` column of ``excluded_keys``. Retained texts are not shuffled."""
    return unpack_row(anti_join(pack_row(docs, key=key), excluded_keys, ["key"]))


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(quoted(name), lit(""))
