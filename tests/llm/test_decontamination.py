"""The benchmark items in these tests are synthetic."""

import random
import re
import unicodedata
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicmart.llm import decontamination
from clinicmart.llm.decontamination import OverlapRule, drop_contaminated, find_overlaps
from clinicmart.llm.jobs import benchmark_contamination
from clinicmart.llm.tiling import greedy_tiles, window_hashes
from clinicmart.llm.words import word_tokens
from clinicmart.operators import bloom
from clinicmart.sources import sizing
from tests.helpers import to_multiset, create_df, capture_plans
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_LISTS = st.lists(st.sampled_from("abc"), max_size=24)


def reference_greedy_tiling(pattern, text, min_length):
    """Take the longest free match, again and again."""
    pattern = list(pattern)
    text = list(text)
    tiles = []
    for length in range(len(pattern), min_length - 1, -1):
        for pattern_start in range(len(pattern) - length + 1):
            for text_start in range(len(text) - length + 1):
                if (
                    pattern[pattern_start : pattern_start + length]
                    == text[text_start : text_start + length]
                ):
                    (
                        pattern[pattern_start : pattern_start + length],
                        text[text_start : text_start + length],
                    ) = [1] * length, [2] * length
                    tiles.append((pattern_start, text_start, length))
    return tiles


def encode_words(words):
    return " ".join(words).encode()


@settings(deadline=None, database=None)
@given(
    st.text(
        st.sampled_from("aAb ß_1,\n\x00ﬁ漢の・😀") | st.characters(codec="utf-8"),
        max_size=30,
    )
)
def test_tokenization_matches_reference_regex_without_hash_collisions(text):
    normalized = unicodedata.normalize("NFKC", text).casefold()
    words = re.findall(
        r"[^\W\u3040-\u30ff\u3400-\u9fff]+|[\u3040-\u30ff\u3400-\u9fff]", normalized
    )
    hashes = word_tokens(text.encode()).tolist()
    assert list(map(hashes.index, hashes)) == list(map(words.index, words))


def test_long_text_is_split_only_at_word_boundaries():
    words = ["seventeen", "x" * 70_000, *["eleven"] * 30_000, "漢"]
    hash_by_word = {word: word_tokens(word.encode()).item() for word in set(words)}
    assert word_tokens(encode_words(words)).tolist() == [
        hash_by_word[word] for word in words
    ]


def test_moving_letters_between_words_changes_seed_hash():
    words = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("abc", repeat=length)
    ]
    seed_hashes = {
        window_hashes(word_tokens(encode_words(pair)), 2).item()
        for pair in product(words, repeat=2)
    }
    assert len(seed_hashes) == len(words) ** 2


@settings(deadline=None, database=None)
@given(WORD_LISTS, WORD_LISTS, st.integers(1, 4))
def test_greedy_tiles_match_reference(pattern, text, min_length):
    actual = greedy_tiles(
        word_tokens(encode_words(pattern)), word_tokens(encode_words(text)), min_length
    )
    assert actual == reference_greedy_tiling(pattern, text, min_length)


def test_seed_filtering_has_no_false_negatives_with_broadcast_disabled(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 8)
    rng = random.Random(1)
    items, texts = (
        [rng.choices("aaabbcde", k=rng.randrange(24)) for _ in range(50)]
        for _ in range(2)
    )
    expected = []
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = reference_greedy_tiling(item, text, min(3, len(item))) if item else []
        matched_words = sum(tile[2] for tile in tiles)
        if matched_words and matched_words >= max(len(item) / 2, min(5, len(item))):
            expected += [(doc_id, item_id, matched_words / len(item), tiles)] * (
                2 if doc_id < 5 else 1
            )
    docs = create_numbered_documents(strained_spark, map(" ".join, texts))
    benchmark = enumerate(map(" ".join, items))
    docs = docs.union(docs.filter("doc_id < 5"))
    benchmark = create_df(strained_spark, BENCHMARK_SCHEMA, benchmark)
    assert sorted(
        find_overlaps(docs, benchmark, OverlapRule(tile_words=3, min_words=5)).collect()
    ) == sorted(expected)


def test_shared_instruction_adds_no_candidates_and_all_quoted_items_match(
    spark, monkeypatch
):
    instruction = generate_text(-1, 12)
    original_tiled = decontamination._tiled
    items = [f"{instruction} {generate_text(seed, 28)}" for seed in range(2, 302)]
    docs = create_numbered_documents(
        spark,
        [
            " ".join(items),
            *(f"{instruction} {generate_text(seed)}" for seed in range(2000, 2200)),
        ],
    )

    def check_count_and_tile(candidates, *args):
        assert candidates.count() == 300
        return original_tiled(candidates, *args)

    monkeypatch.setattr(decontamination, "_tiled", check_count_and_tile)
    actual = find_overlaps(
        docs, create_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    ).collect()
    assert sorted(actual) == [
        (0, item_id, 1.0, [(0, 40 * item_id, 40)]) for item_id in range(300)
    ]


def test_repetitive_sequences_are_tiled_without_enumerating_pairs():
    assert greedy_tiles(np.ones(5_000, np.uint64), np.ones(300_000, np.uint64), 4) == [
        (0, 0, 5_000)
    ]


def test_detects_reordered_reformatted_and_edited_passages(spark):
    words = generate_text(1, 40).split()
    variants = [
        words,
        words[30:] + words[10:20] + ["meanwhile"] + words[:10] + words[20:30],
        [f"“{word.upper()}”," for word in words],
        ["other" if index % 10 == 9 else word for index, word in enumerate(words)],
        words[:20],
        words[:19],
        words[:10] * 4,
        words[::-1],
        ["漢字の問題です"],
    ]
    docs = create_numbered_documents(
        spark,
        [
            f"{generate_text(50, 7)} {' '.join(variant)} {generate_text(51)}"
            for variant in variants
        ],
    )
    benchmark = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (5, generate_text(1, 40)),
            (5, generate_text(1, 40)),
            (6, "漢字の問題"),
            (7, generate_text(2)),
        ],
    )
    overlaps, plans = capture_plans(lambda: find_overlaps(docs, benchmark))
    rows = overlaps.collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        [(0, 5, 1), (1, 5, 1), (2, 5, 1), (3, 5, 0.9), (4, 5, 0.5), (8, 6, 1)]
    )
    assert [row.tiles for row in rows if row.doc_id == 1] == [
        [(0, 28, 10), (10, 17, 10), (20, 38, 10), (30, 7, 10)]
    ]
    assert len(re.findall(r"LocalTableScan \[doc_id", "".join(plans))) == 1


def test_sample_documents_are_flagged_iff_they_quote_a_benchmark_item(
    spark, sample_tables
):
    items = [
        word_tokens(row["text"].encode()).tobytes()
        for row in read_rows(sample_tables, "benchmark")
    ]
    docs = read_rows(sample_tables, "documents")
    texts = {row["doc_id"]: word_tokens(row["text"].encode()).tobytes() for row in docs}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert to_multiset(
        benchmark_contamination(spark, sample_tables).select("doc_id", "contaminated")
    ) == to_multiset(expected.items())


def test_edge_case_documents_are_dropped_by_text_not_id(spark, odd_documents):
    leaked_texts = [
        generate_text(3),
        generate_text(5),
        generate_text(10, 120_000),
        "two words",
    ]
    items = [
        (None, leaked_texts[0]),
        (1, leaked_texts[1]),
        (2, leaked_texts[2][-300:]),
        (3, None),
        (4, ""),
        (5, "two words"),
    ]
    clean_df = drop_contaminated(
        odd_documents, create_df(spark, BENCHMARK_SCHEMA, items)
    )
    assert to_multiset(clean_df) == to_multiset(
        (*row, *CONFLICTING_COLUMNS)
        for row in make_edge_case_rows()
        if row[1] not in leaked_texts
    )


def test_empty_tables_flag_nothing(spark, odd_documents, no_documents):
    result_df = benchmark_contamination(
        spark,
        {
            "documents": odd_documents,
            "benchmark": create_df(spark, BENCHMARK_SCHEMA, []),
        },
    )
    assert to_multiset(result_df) == to_multiset(
        (row[0], False, None, None, None) for row in make_edge_case_rows()
    )
    assert find_overlaps(
        no_documents, create_df(spark, BENCHMARK_SCHEMA, [(1, generate_text(1))])
    ).isEmpty()
