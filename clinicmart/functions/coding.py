"""Column expressions that map values to labels and codes."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from clinicmart.functions.columns import ColumnOrName, as_column
from clinicmart.functions.text import fold, fold_literal

# Method status codes used in the annual return.
NEW, CHANGED, MAINTAINED = "1", "2", "3"


def first_match(
    cases: Iterable[tuple[Column, Column | str]], default: Column | str | None = None
) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs, falling back to ``default``."""
    first, *rest = cases
    result = when(*first)
    for condition, value in rest:
        result = result.when(condition, value)
    return result.otherwise(default)


def recode(
    text: ColumnOrName, mapping: Mapping[str, str], default: Column | str | None = None
) -> Column:
    """Map text values, ignoring case and trailing spaces. Null and unmapped values return ``default``."""
    key = fold(text)
    return first_match(
        ((key == fold_literal(old), new) for old, new in mapping.items()), default
    )


def yes_no_flag(condition: Column) -> Column:
    """Return Y if the condition is true, or N if it is false or null."""
    return when(condition, "Y").otherwise("N")


def label_presence(
    columns: Sequence[ColumnOrName], labels: Mapping[tuple[bool, ...], str]
) -> Column:
    """Label each row according to which columns are non-null.

    ``labels`` is keyed by a tuple with one boolean per column. Unmapped combinations return null.
    """
    bitmask = lit(0)
    for column in columns:
        bitmask = bitmask * 2 + as_column(column).isNotNull().cast("int")
    return lit(
        [labels.get(flags) for flags in product((False, True), repeat=len(columns))]
    )[bitmask]


def classify_transition(
    previous: ColumnOrName, current: ColumnOrName, default: Column | str
) -> Column:
    """Return ``MAINTAINED`` if the methods match, ``CHANGED`` if they differ, or ``default`` if either is null."""
    is_unchanged = as_column(previous) == as_column(current)
    return first_match([(is_unchanged, MAINTAINED), (~is_unchanged, CHANGED)], default)
