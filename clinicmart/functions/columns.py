"""Shared helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, isnotnull, lit, transform

ColumnOrName = Column | str

TOTAL_TYPE = "decimal(28,4)"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def backticked(name: str) -> str:
    """Quote a SQL identifier that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Reference a column by its literal schema name, escaping any special characters."""
    return col(backticked(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check whether all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(map(isnotnull, columns))


def is_true(condition: ColumnOrName) -> Column:
    """Treat a null condition as false, so that filtering on its negation keeps those rows."""
    return as_column(condition).eqNullSafe(True)


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~as_column(left).eqNullSafe(as_column(right))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating the value once per row even if nested lambdas reuse it."""
    return get(transform(array(value), func), 0)


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]
