"""Text matching and cleaning.

The source systems ignore case and trailing spaces when comparing text, so stored values vary in both.
Predicates here compare case-folded text and return null for null input, so their negations also filter out nulls.
"""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    greatest,
    instr,
    left,
    like,
    lit,
    lower,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    substr,
    transform,
    translate,
    trim,
    upper,
    when,
)

from clinicmart.functions.columns import ColumnOrName, any_of, as_column, bind_once

_ACCENTED_LATIN = "".join(map(chr, range(ord("à"), ord("ž") + 1)))


def fold(text: ColumnOrName) -> Column:
    """Lowercase the text and trim trailing spaces."""
    return lower(rtrim(text))


def fold_columns(*names: str) -> list[Column]:
    """Apply ``fold`` to each column, preserving its name, for use in ``select`` and ``groupBy``."""
    return [fold(name).alias(name) for name in names]


def fold_literal(text: str) -> str:
    """Apply the same normalisation as ``fold`` to a Python string."""
    return text.rstrip(" ").lower()


def text_in(text: ColumnOrName, *values: str) -> Column:
    """Check whether the text equals any of the values, ignoring case and trailing spaces."""
    return fold(text).isin([fold_literal(value) for value in values])


def is_yes(flag: ColumnOrName) -> Column:
    """Check whether a Y/N flag is set."""
    return text_in(flag, "Y")


def contains_any(text: ColumnOrName, *substrings: str) -> Column:
    """Check whether the text contains any of the substrings, ignoring case."""
    lowered = lower(text)
    return any_of(lowered.contains(substring.lower()) for substring in substrings)


def byte_ngrams(text: Column, length: Column) -> Column:
    """Return the text's byte n-grams, or all its bytes if fewer than ``length``. Byte offsets avoid a string scan."""

    def extract_ngrams(encoded: Column) -> Column:
        starts = sequence(lit(1), greatest(F.length(encoded) - length + 1, lit(1)))
        return transform(starts, lambda start: substr(encoded, start, length))

    return bind_once(text.cast("binary"), extract_ngrams)


def text_like(text: ColumnOrName, pattern: Column | str) -> Column:
    """Check whether the whole text matches a LIKE pattern in which ``%`` is the only special character."""
    return like(fold(text), regexp_replace(fold(lit(pattern)), r"[\\_]", r"\\$0"))


def replace_text(
    text: ColumnOrName, old: Column | str, new: Column | str = ""
) -> Column:
    """Replace every case-insensitive match of a literal, leaving the rest of the text unchanged."""
    pattern, replacement = (
        regexp_replace(lit(part), r"\p{Punct}", r"\\$0") for part in (old, new)
    )
    return regexp_replace(text, concat(lit("(?iu)"), pattern), replacement)


def replace_many(
    text: ColumnOrName, pairs: Column | Sequence[tuple[str, str]]
) -> Column:
    """Apply ``replace_text`` for each (old, new) pair in a list or array column, chaining the results in order.

    Every value is checked against every pair, so use ``operators.replacements`` for long lists.
    """

    def apply_replacement(acc: Column, pair: Column) -> Column:
        has_match = upper(acc).contains(upper(pair[0]))
        return when(has_match, replace_text(acc, pair[0], pair[1])).otherwise(acc)

    pairs_col = (
        pairs
        if isinstance(pairs, Column)
        else lit(list(map(list, pairs))).cast("array<array<string>>")
    )
    return aggregate(pairs_col, as_column(text), apply_replacement)


def normalise_key(text: ColumnOrName) -> Column:
    """Uppercase the text and remove all spaces, for comparing keys such as postcodes."""
    return upper(replace(text, lit(" ")))


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase a name and strip accents and non-letter characters, which are entered inconsistently."""
    unaccented = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LATIN
    )
    return translate(
        regexp_replace(lower(text), r"\P{L}", ""), _ACCENTED_LATIN, unaccented
    )


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty or space-only text with null."""
    return when(rtrim(text) != "", as_column(text))


def default_blank(text: ColumnOrName, default: str) -> Column:
    """Replace null, empty or space-only text with ``default``."""
    return coalesce(blank_to_null(text), lit(default))


def concat_ws_strict(
    separator: str, first: ColumnOrName, *rest: ColumnOrName
) -> Column:
    """Concatenate columns with a separator. Unlike ``concat_ws``, the result is null if any input is null."""
    return concat(
        first, *(item for column in rest for item in (lit(separator), column))
    )


def flatten_lines(text: ColumnOrName) -> Column:
    """Replace line feeds with pipes so that a comment fits in one report cell."""
    return replace(text, lit("\n"), lit("|"))


def split_outcome(label: ColumnOrName) -> tuple[Column, Column]:
    """Split an "outcome - reason" label at its first hyphen.

    One character on each side of the hyphen is treated as padding. If there is no hyphen, the whole label
    is the outcome and the reason is null.
    """
    label = as_column(label)
    hyphen_pos = instr(label, "-")
    outcome = when(hyphen_pos > 0, left(label, hyphen_pos - 2)).otherwise(label)
    return outcome, when(hyphen_pos > 0, substr(label, hyphen_pos + 2))


def split_location_team(label: ColumnOrName) -> tuple[Column, Column]:
    """Split a "location - team" label, treating later delimiters as word separators in the team name.

    If there is no delimiter, the whole label is used for both location and team.
    """
    label = as_column(label)
    split_pos = instr(label, " -")
    location = trim(left(label, split_pos))
    team = trim(replace(substr(label, split_pos + 1), lit("- ")))
    return when(split_pos > 0, location).otherwise(label), when(
        split_pos > 0, team
    ).otherwise(label)
