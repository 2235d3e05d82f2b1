"""Lookups against the shared code table, which stores code labels, small dimensions and job configuration."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, isnotnull, min_by, when

from clinicmart.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    is_distinct_from,
)
from clinicmart.functions.text import fold, text_in
from clinicmart.operators.replacements import replace_in_order
from clinicmart.sources.sizing import fits_broadcast, is_small, snapshot_with_size

_KEY = "_code_key"


class CodeBook:
    """Code table lookups, using a broadcast join if the table is small enough and a shuffle join otherwise.

    A *code list* is the set of rows that share a ``list_name``. Values are matched on the label normalised by
    ``fold``. Duplicate labels resolve to the lowest ``code_id``, so lookups never cause join fan-out.
    """

    def __init__(self, codes: DataFrame):
        # Materialising provides a size for tables without statistics, such as JDBC sources.
        stored = codes if is_small(codes) else snapshot_with_size(codes).lasting()
        self._small = fits_broadcast(stored)
        df = codes if stored is codes else stored.rows
        # A single partition lets code lists be deduplicated without a shuffle.
        self._codes = df.coalesce(1) if self._small else df

    def decode(self, df: DataFrame, **roles: str) -> DataFrame:
        """Add a label column for each code column in ``roles``, e.g. ``status="status_code"``.

        Unknown codes get a null label. All joins reuse the same broadcast.
        """
        for label_col, code_col in roles.items():
            df = self._join(
                df,
                code_col,
                self._codes.select("code_id", "label").toDF(_KEY, label_col),
                "left",
            )
        return df

    def keep_labelled(self, df: DataFrame, code_col: str, *labels: str) -> DataFrame:
        """Filter to rows whose code has one of the given labels."""
        matching_codes = (
            self._codes.filter(text_in("label", *labels)).select("code_id").toDF(_KEY)
        )
        return self._join(df, code_col, matching_codes, "left_semi")

    def keep_unknown(self, df: DataFrame, *code_cols: str) -> DataFrame:
        """Filter to rows where any of ``code_cols`` has a non-null value that is missing from the code table."""
        joined = df
        for code_col in code_cols:
            joined = self._join(
                joined,
                code_col,
                self._codes.select("code_id", "code_id").toDF(_KEY, f"_{code_col}"),
                "left",
            )
        return joined.filter(
            any_of(is_distinct_from(code_col, f"_{code_col}") for code_col in code_cols)
        ).select(*df.columns)

    def look_up(
        self,
        df: DataFrame,
        list_name: str,
        value: ColumnOrName,
        *,
        key: Callable[[ColumnOrName], Column] = fold,
        **outputs: str,
    ) -> DataFrame:
        """Add columns from the matching code list entry, e.g. ``method="larc_type"``, or nulls if none matches.

        ``key`` normalises both the value and the labels to form the join key.
        """
        entries = (
            self.entries(list_name)
            .groupBy(key("label").alias(_KEY))
            .agg(
                *(
                    min_by(column, "code_id").alias(name)
                    for name, column in outputs.items()
                )
            )
        )
        return self._join(df, key(value), entries, "left")

    def flag_listed(
        self, df: DataFrame, list_name: str, value: ColumnOrName, flag: str
    ) -> DataFrame:
        """Add a boolean column indicating whether the value is in the code list, or null if the value is null."""
        joined = self.look_up(df, list_name, value, **{flag: "code_id"})
        return joined.withColumn(flag, when(isnotnull(value), isnotnull(flag)))

    def keep_listed(
        self, df: DataFrame, list_name: str, value: ColumnOrName
    ) -> DataFrame:
        """Filter to rows whose value is in the code list, using a semi join to support lists of any size."""
        return self._join(
            df,
            fold(value),
            self.entries(list_name).select(fold("label").alias(_KEY)),
            "left_semi",
        )

    def patch(
        self, df: DataFrame, list_name: str, column: str, *, by: str | None = None
    ) -> DataFrame:
        """Overwrite ``column`` with the code list's mapped value for ``by``, even if that value is null.

        ``by`` defaults to ``column``. Unmatched rows are unchanged.
        """
        joined = self.look_up(
            df, list_name, by or column, _entry="code_id", _mapped="mapped"
        )
        patched = when(isnotnull("_entry"), col("_mapped")).otherwise(col(column))
        return joined.withColumn(column, patched).drop("_entry", "_mapped")

    def replacements(
        self, df: DataFrame, list_name: str, column: str, output_col: str
    ) -> DataFrame:
        """Map each distinct value of ``column`` that contains a code list label to its replacement in ``output_col``.

        Entries are applied in ``code_id`` order, each replacing its label (case-insensitively) with its mapped
        value. Entries without a label or a mapped value are skipped.
        """
        rules = (
            self.entries(list_name)
            .select("code_id", "label", "mapped")
            .toDF("position", "old", "new")
        )
        return replace_in_order(df, column, rules, output_col)

    def entries(self, list_name: str) -> DataFrame:
        """Return all rows of a code list."""
        return self._codes.filter(col("list_name") == list_name)

    def settings(self, list_name: str) -> list[Row]:
        """Collect a job configuration list, such as the tables to load, in ``code_id`` order.

        These lists are maintained manually and do not grow with the data, so they are safe to collect.
        """
        return self.entries(list_name).orderBy("code_id").collect()

    def _join(
        self, df: DataFrame, key: ColumnOrName, lookup_df: DataFrame, how: str
    ) -> DataFrame:
        lookup_df = broadcast(lookup_df) if self._small else lookup_df
        return df.join(lookup_df, as_column(key) == col(_KEY), how).drop(_KEY)
