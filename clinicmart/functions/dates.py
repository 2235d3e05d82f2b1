"""Date arithmetic and strict date parsing.

Timestamps are timezone-naive unless described as instants, and no function depends on the session time zone.
When compared with a timestamp, a date is treated as midnight at the start of that day.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_add,
    datediff,
    floor,
    lit,
    make_dt_interval,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    when,
    year,
)

from clinicmart.functions.columns import ColumnOrName, as_column

_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_TIME_OF_DAY = rf"\A{_HOUR_MINUTE}(:[0-5]\d)?\z"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = rf"[ T]{_HOUR_MINUTE}:[0-5]\d(\.\d{{1,7}})?"
_ISO_TIMESTAMP = rf"\A{_ISO_DATE}({_ISO_TIME})?\z"
_ISO_WITH_OFFSET = rf"\A{_ISO_DATE}{_ISO_TIME}(Z| ?[+-]((0\d|1[0-3]):[0-5]\d|14:00))\z"


@dataclass(frozen=True)
class Period:
    """A date range with inclusive start and end."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends ({self.end}) before it starts ({self.start})"
            )

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a period in the form ``2024-04-01..2025-03-31``."""
        start, _, end = text.partition("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    @classmethod
    def days_ahead(cls, start: date, days: int) -> "Period":
        """Return the period from ``start`` to the given number of days later."""
        return cls(start, start + timedelta(days))

    @classmethod
    def previous_quarter(cls, day: date) -> "Period":
        """Return the calendar quarter before the one containing ``day``."""
        end = date(day.year, day.month - (day.month - 1) % 3, 1) - timedelta(1)
        return cls(date(end.year, end.month - 2, 1), end)

    def days(self) -> list[date]:
        """Return all dates in the period in ascending order."""
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]

    def holds(self, column: ColumnOrName) -> Column:
        """Check whether a date is in the period. Timestamps after 00:00 on the end date are excluded."""
        return as_column(column).between(
            date_literal(self.start), date_literal(self.end)
        )


def date_literal(day: date) -> Column:
    """Create a date literal."""
    return lit(day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``F.lit`` would tie the value to a time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def on_or_after(column: ColumnOrName, day: date, months_back: int = 0) -> Column:
    """Check whether a date or timestamp is on or after ``day`` minus ``months_back`` calendar months."""
    return as_column(column) >= add_months(date_literal(day), -months_back)


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def ceil_to_date(timestamp: ColumnOrName) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its own date."""
    day = date_of(timestamp)
    return when(as_column(timestamp) > day, date_add(day, 1)).otherwise(day)


def shift_days(timestamp: ColumnOrName, days: int) -> Column:
    """Shift a timestamp by whole days, preserving the time of day."""
    return as_column(timestamp) + make_dt_interval(lit(days))


def month_start(column: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(date_of(column), "month")


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return year(day) * 12 + month(day)


def week_start(column: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date_of(column), "week")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss[.fffffff]]`` with a space or T separator, returning null for other input.

    A plain cast would also accept padding, partial dates and zone offsets. A seventh fractional digit
    is truncated.
    """
    text = as_column(text)
    return when(text.rlike(_ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an instant in the ``parse_timestamp`` format, assuming UTC if no offset is given.

    The time may be followed by ``Z`` or an offset of up to 14:00. One space is allowed before the offset's sign.
    """
    text = as_column(text)
    utc_text = concat(parse_timestamp(text).cast("string"), lit("Z"))
    return (
        when(text.rlike(_ISO_WITH_OFFSET), text)
        .otherwise(utc_text)
        .try_cast("timestamp_ltz")
    )


def to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``, bypassing the session time zone to avoid DST ambiguity."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal(datetime(1970, 1, 1))
    )


def combine_date_time(date_col: ColumnOrName, time_text: ColumnOrName) -> Column:
    """Combine a date and an ``HH:mm[:ss]`` string into a timestamp, returning null if the time is invalid."""
    time_text = as_column(time_text)
    combined = concat(date_of(date_col).cast("string"), lit(" "), time_text)
    return when(time_text.rlike(_TIME_OF_DAY), combined.try_cast("timestamp_ntz"))


def format_weeks_days(days: ColumnOrName) -> Column:
    """Format a day count as weeks and days: 62 becomes ``8w 6d`` and null becomes ``w d``."""
    days = as_column(days)
    weeks = call_function("div", days, lit(7))
    return concat_ws(
        "", weeks.cast("string"), lit("w "), (days % 7).cast("string"), lit("d")
    )


def impute_age(age: ColumnOrName, birth_date: ColumnOrName, on: ColumnOrName) -> Column:
    """Return the stored age, falling back to the difference in calendar years between ``on`` and ``birth_date``."""
    return coalesce(age, year(on) - year(birth_date))


def service_years(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time between two dates in 365.25-day years, rounded to two decimal places."""
    days = datediff(end, start).cast("decimal(10,0)")
    return (days / lit("365.25").cast("decimal(5,2)")).cast("decimal(10,2)")


def service_ymd(
    start: ColumnOrName, end: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Return the time between two dates as whole years, remaining months and remaining days.

    A month is complete on its anniversary, or on the last day of a shorter month. All three values
    are null if ``start`` is after ``end``.
    """
    start, end = as_column(start), as_column(end)
    month_diff = when(start <= end, month_index(end) - month_index(start))
    months = month_diff - (add_months(start, month_diff) > end).cast("int")
    return (
        floor(months / 12).cast("int"),
        months % 12,
        datediff(end, add_months(start, months)),
    )
