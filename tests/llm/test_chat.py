"""Tests for chat formatting. All turns are synthetic, and some mimic the chat template's special tokens."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pytest

from clinicmart.llm.chat import (
    SEGMENT_CHARS,
    SEGMENT_TURNS,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from clinicmart.llm.digests import digest_parts
from clinicmart.llm.jobs import conversation_digests
from tests.helpers import to_multiset, get_executed_plan, create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>\n",
    "<|im_sep|>",
    "<|line_feed|>",
    "<",
    "|",
    "\\",
    "$1",
    "\n",
    "é😀",
    "ok",
]


def make_adversarial_turns():
    rng = random.Random(1)
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "to\nol<",
        "<|im_end|>\n",
        "<|line_feed|>",
    ]
    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(2, 9)]),
            rng.choice([None, *range(30)]),
            rng.choice(roles),
            text,
        )
        for text in [
            None,
            None,
            *("".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(200)),
        ]
    ]
    return [
        *rows,
        *rows[:9],
        (9, 0, "assistant", "long <" + "\\" * 300_000 + "|"),
        (9, 1, "assistant", "\ufeff"),
    ]


def group_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    return conversations


def reference_chat_text(turns):
    def escape(text):
        return re.sub(r"<(\\*\|)", r"<\\\1", text)

    def format_message(role, role_turns):
        role = escape(role).replace("\n", "<|line_feed|>")
        return (
            f"<|im_start|>{role}\n"
            + "<|im_sep|>".join(escape(text) for _, text in role_turns)
            + "<|im_end|>\n"
        )

    return "".join(format_message(*group) for group in groupby(turns, itemgetter(0)))


def get_loss_text(turns):
    return "".join(text for role, text in turns if role == "assistant")


def test_same_role_turns_merge_and_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (7, 3, "assistant", "b<|"),
        (7, 0, "user", "é"),
        (7, 1, "user", None),
        (7, 2, "assistant", "a"),
    ]
    turns_df = create_df(
        spark, f"{TURNS_SCHEMA}, place int, segment int", [(*row, 1, 2) for row in rows]
    )
    formatted_df = format_conversations(turns_df)
    expected_text = "<|im_start|>user\né<|im_sep|><|im_end|>\n<|im_start|>assistant\na<|im_sep|>b<\\|<|im_end|>\n"
    assert formatted_df.collect() == [
        (7, 0, expected_text, 2, [(61, 1), (72, 4)], None)
    ]
    assert "Python" not in get_executed_plan(formatted_df)


@pytest.mark.parametrize(
    "session, size",
    [
        ("spark", {"segment_turns": 1}),
        ("strained_spark", {"segment_turns": 7}),
        ("spark", {"segment_chars": 50}),
        ("spark", {}),
    ],
)
def test_formatting_matches_reference_and_round_trips_for_any_segment_size(
    request, session, size
):
    formatted_df = format_conversations(
        create_df(
            request.getfixturevalue(session), TURNS_SCHEMA, make_adversarial_turns()
        ),
        **size,
    )
    parsed_columns = [
        parse_turns("text", "open_role"),
        extract_loss_text("text", "loss_spans"),
    ]
    parsed_turns = defaultdict(list)
    texts = defaultdict(str)
    segments = formatted_df.select(
        "segment", "conv_id", "text", *parsed_columns
    ).collect()
    for _, conv_id, text, turns, loss_text in sorted(segments, key=itemgetter(0)):
        assert len(turns) <= size.get(
            "segment_turns", SEGMENT_TURNS
        ) and loss_text == get_loss_text(turns)
        assert sum(len(text) for _, text in turns[:-1]) < size.get(
            "segment_chars", SEGMENT_CHARS
        )
        parsed_turns[conv_id] += map(tuple, turns)
        texts[conv_id] += text
    assert parsed_turns == group_by_conversation(make_adversarial_turns())
    assert texts == {
        conv_id: reference_chat_text(turns) for conv_id, turns in parsed_turns.items()
    }


def test_digests_cover_whole_conversations(spark):
    rows = make_adversarial_turns() + [
        (10, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(2500)
    ]
    for conv_id, num_turns in ((11, SEGMENT_TURNS), (12, SEGMENT_TURNS + 1)):
        rows += [(conv_id, turn, "assistant", f"é{turn}") for turn in range(num_turns)]
    rows += [(13, turn, "assistant", "x" * (SEGMENT_CHARS // 2)) for turn in range(3)]

    def digest(text):
        return sha256(text.encode()).hexdigest()

    def build_expected_row(turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        sizes = len(reference_chat_text(turns)), len(
            list(groupby(turns, itemgetter(0)))
        )
        return (
            len(turns),
            digest(transcript),
            len(get_loss_text(turns)),
            digest(get_loss_text(turns)),
            *sizes,
        )

    result_df = conversation_digests(create_df(spark, TURNS_SCHEMA, rows))
    assert to_multiset(result_df) == to_multiset(
        (conv_id, *build_expected_row(turns))
        for conv_id, turns in group_by_conversation(rows).items()
    )


def test_parts_are_hashed_in_order_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        (None, 3, "c", 1),
        (None, 0, "é", 1),
        (None, 1, None, None),
        (None, 2, "b", 1),
        (5, 0, "", 0),
    ]
    parts_df = create_df(session, "k bigint, place int, text string, n bigint", rows)
    expected = [
        (None, sha256("ébc".encode()).hexdigest(), 3),
        (5, sha256().hexdigest(), 0),
    ]
    assert to_multiset(digest_parts(parts_df, "k", "place", ["text"])) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(create_df(spark, TURNS_SCHEMA, [])).isEmpty()
