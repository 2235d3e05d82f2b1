r"""Format conversation turns as training text with a loss mask, using only built-in Spark expressions.

The template is ChatML. Consecutive turns with the same role are merged into one message with a separator token::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>
    <|im_start|>assistant
    third turn<|im_end|>

To prevent special token injection, ``<|`` is escaped as ``<\|``, and an existing ``<\|`` gains another backslash.
All other text is unchanged, and ``parse_turns`` recovers the original turns exactly.
"""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    flatten,
    floor,
    get,
    isnull,
    lit,
    log2,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from clinicmart.functions.columns import (
    ColumnOrName,
    as_column,
    is_distinct_from,
    bind_once,
)
from clinicmart.llm.rows import text_or_empty
from clinicmart.operators.sequences import Sequences

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
LINE_FEED_IN_ROLE = "<|line_feed|>"
SEGMENT_TURNS, SEGMENT_CHARS = 1024, 2**20

_UTF32_BYTES = 4


def format_conversations(
    turns: DataFrame,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ChatML, ignoring other columns.

    The output columns are ``conv_id``, ``segment``, the formatted ``text``, ``n_messages`` (messages starting in the
    segment), ``loss_spans`` (zero-based code point spans of the ``loss_roles`` turns) and ``open_role`` (set when
    the segment starts mid-message). Each conversation produces one row, segment 0, unless it exceeds
    ``segment_turns`` turns or ``segment_chars`` characters. Longer ones continue in higher-numbered segments to limit
    task memory. Concatenating the segments gives the same text for any segment size. Turns are never split.

    Turns are ordered by ``turn`` (nulls last), then role and text. A null role or text is treated as empty, rows with
    a null ``conv_id`` form one conversation, duplicate rows are kept, and empty input produces empty output.
    """
    if min(segment_turns, segment_chars) < 1:
        raise ValueError("A segment must hold at least one turn and one character")
    role, text = (text_or_empty(name).alias(name) for name in ("role", "text"))
    cleaned_df = turns.select(
        "conv_id", isnull("turn").alias("unnumbered"), "turn", role, text
    )
    ordered_turns = Sequences.of(
        cleaned_df, ["conv_id"], ["unnumbered", "turn", "role", "text"]
    )
    indexed_turns = replace(
        ordered_turns.sum_before(place=lit(1), chars=F.length("text")), order=["place"]
    )
    segment = floor(col("place") / segment_turns) + floor(col("chars") / segment_chars)
    turn = struct(
        "place", "role", "role_before", "role_after", escape("text").alias("text")
    )
    segments_df = (
        indexed_turns.previous(role_before="role")
        .following(role_after="role")
        .to_frame()
        .groupBy("conv_id", segment.alias("segment"))
        .agg(
            bind_once(sort_array(collect_list(turn)), _merge_adjacent).alias("messages")
        )
        .withColumn(
            "pieces",
            flatten(
                transform(
                    "messages", lambda message: _message_parts(message, loss_roles)
                )
            ),
        )
    )
    first_message = col("messages")[0]
    return segments_df.select(
        "conv_id",
        "segment",
        array_join("pieces.text", "").alias("text"),
        (size("messages") - (~first_message["opens"]).cast("int")).alias("n_messages"),
        _loss_spans(col("pieces")).alias("loss_spans"),
        when(~first_message["opens"], first_message["role"]).alias("open_role"),
    )


def parse_turns(
    formatted: ColumnOrName, open_role: ColumnOrName | None = None
) -> Column:
    """Parse formatted text into the original ``role`` and ``text`` of each turn, reversing merging and escaping.

    Pass ``open_role`` when parsing a single segment of a longer conversation.
    """

    def parse_message(role_and_body: Column) -> Column:
        role = unescape(F.replace(role_and_body[0], lit(LINE_FEED_IN_ROLE), lit("\n")))
        texts = split(F.replace(role_and_body[1], lit(END)), re.escape(SEPARATOR))
        return transform(
            texts, lambda text: struct(role.alias("role"), unescape(text).alias("text"))
        )

    chatml = as_column(formatted)
    if open_role is not None:
        chatml = coalesce(
            concat(_turn_header(open_role), substr(chatml, lit(len(SEPARATOR) + 1))),
            chatml,
        )
    messages = array_remove(split(chatml, re.escape(START)), "")
    return flatten(
        transform(
            transform(messages, lambda message: split(message, "\n", 2)), parse_message
        )
    )


def extract_loss_text(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Extract the text covered by the loss mask, unescaped and concatenated without separators."""

    # UTF-32 is fixed-width, so spans can be sliced without scanning. Decode the last character of the preceding
    # delimiter too, so that a span's first character is never mistaken for a byte order mark.
    def decode_span(encoded: Column, span: Column) -> Column:
        span_bytes = substr(
            encoded,
            (span["start"] - 1) * _UTF32_BYTES + 1,
            (span["length"] + 1) * _UTF32_BYTES,
        )
        return unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

    def decode_spans(encoded: Column) -> Column:
        return transform(loss_spans, lambda span: decode_span(encoded, span))

    return array_join(bind_once(encode(formatted, "UTF-32"), decode_spans), "")


def escape(text: ColumnOrName) -> Column:
    """Escape sequences that could be mistaken for special tokens."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: ColumnOrName) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _turn_header(role: ColumnOrName) -> Column:
    return concat(
        lit(START),
        F.replace(escape(role), lit("\n"), lit(LINE_FEED_IN_ROLE)),
        lit("\n"),
    )


def _merge_adjacent(turns: Column) -> Column:
    """Merge consecutive same-role turns into messages, flagging whether each ``opens`` and ``closes`` in the segment.

    The aggregation accumulates only indices to avoid copying text.
    """

    def add_boundary(ends: Column, index: Column) -> Column:
        same_role_as_next = turns[index]["role"] == get(turns, index + 1)["role"]
        return when(same_role_as_next, ends).otherwise(array_append(ends, index))

    def to_message(first: Column, last: Column) -> Column:
        role = turns[first]["role"]
        return struct(
            role.alias("role"),
            transform(sequence(first, last), lambda index: turns[index]["text"]).alias(
                "texts"
            ),
            is_distinct_from(turns[first]["role_before"], role).alias("opens"),
            is_distinct_from(turns[last]["role_after"], role).alias("closes"),
        )

    def to_messages(ends: Column) -> Column:
        return transform(
            ends,
            lambda last, i: to_message(coalesce(get(ends, i - 1) + 1, lit(0)), last),
        )

    return aggregate(
        sequence(lit(0), size(turns) - 1),
        array().cast("array<int>"),
        add_boundary,
        to_messages,
    )


def _message_parts(message: Column, loss_roles: Sequence[str]) -> Column:
    """Return a message's delimiters and turn texts in order, each with an ``in_loss`` flag."""

    def make_part(text: Column, in_loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(in_loss).alias("in_loss"))

    def make_turn_parts(text: Column, index: Column) -> Column:
        prefix = when(
            (index == 0) & message["opens"], _turn_header(message["role"])
        ).otherwise(SEPARATOR)
        return array(
            make_part(prefix), make_part(text, message["role"].isin(*loss_roles))
        )

    end_part = make_part(when(message["closes"], END).otherwise(""))
    return concat(
        flatten(transform(message["texts"], make_turn_parts)), array(end_part)
    )


def _loss_spans(parts: Column) -> Column:
    def to_span(part: Column, end: Column) -> Column:
        length = F.length(part["text"])
        return when(
            part["in_loss"],
            struct((end - length).alias("start"), length.alias("length")),
        )

    end_offsets = _prefix_sums(
        transform(parts, lambda part: F.length(part["text"])), size(parts)
    )
    return array_compact(zip_with(parts, end_offsets, to_span))


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by doubling the stride on each pass. Appending each sum would copy the array every time."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(sequence(lit(0), log2(count).cast("int")), values, scan_step)
