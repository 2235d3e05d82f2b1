"""All texts in these tests are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from clinicmart.llm import collocations
from clinicmart.llm.collocations import frequent_ngrams, mine_collocations
from clinicmart.llm.hash_filter import broadcast_bloom_filter, may_hold
from clinicmart.llm.jobs import phrase_collocations
from clinicmart.llm.misra_gries import MisraGries
from clinicmart.llm.ngrams import split_passages
from clinicmart.operators import bloom
from clinicmart.sources.scratch import Snapshot
from tests.helpers import assert_matches_spec, to_multiset, create_df
from tests.llm.corpus import documents, make_edge_case_rows

TEXTS = st.text(st.sampled_from("aAbé  \t.\n"), max_size=40)


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = (
                (start, start + length)
                for length in range(1, max_words + 1)
                for start in range(len(words))
            )
            counts.update(
                (lang or "und", " ".join(words[start:end]))
                for start, end in spans
                if end <= len(words)
            )
    return counts


def reference_collocations(counts, min_count, nested_percent, top):
    for lang in {lang for lang, _ in counts}:
        freqs = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        n_words = sum(count for phrase, count in freqs.items() if " " not in phrase)
        candidates = {
            phrase: count
            for phrase, count in freqs.items()
            if " " in phrase and count >= min_count
        }
        scored = []
        for phrase, count in candidates.items():
            containing_counts = [
                freqs[other]
                for other in candidates
                if other != phrase and f" {phrase} " in f" {other} "
            ]
            split_counts = [
                (freqs[phrase[: space.start()]], freqs[phrase[space.end() :]])
                for space in re.finditer(" ", phrase)
            ]
            left, right = min(
                split_counts,
                key=lambda pair: 1000 * count * n_words // (pair[0] * pair[1]),
            )
            if 100 * max(containing_counts, default=0) < nested_percent * count:
                scored.append(
                    (
                        phrase,
                        count,
                        left,
                        right,
                        n_words,
                        1000 * count * n_words // (left * right),
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top], 1))


def make_repetitive_rows():
    rng = random.Random(1)
    parts = [
        "New York City",
        "new york",
        "of the",
        "a",
        "a",
        "É",
        "é",
        "😀",
        "￿",
        "of",
        ",",
        ".",
        "\t",
        "\x0c",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(150)]
    return [
        *make_edge_case_rows(),
        *((None, text, rng.choice(["en", "und", None]), None) for text in texts),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=40), min_size=1, max_size=6),
    st.integers(1, 30),
)
def test_merged_summaries_retain_frequent_items_within_capacity(streams, threshold):
    exact_counts = Counter(item for stream in streams for item in stream)
    merged = MisraGries(exact_counts.total() // threshold + 1)
    for stream in streams:
        summary = MisraGries(merged.capacity)
        summary.merge(np.array(stream, np.uint32), np.ones(len(stream), np.uint8))
        merged.merge(*summary.counters(), summary.error)
        assert len(merged.counters()[0]) <= merged.capacity
    counters = dict(zip(*merged.counters()))
    assert all(
        0 <= count - counters.get(item, 0) <= merged.error < threshold
        for item, count in exact_counts.items()
    )
    assert set(merged.survivors(threshold)) >= {
        item for item, count in exact_counts.items() if count >= threshold
    }


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(TEXTS, st.sampled_from("xy")), min_size=1, max_size=4),
    st.integers(1, 4),
    st.integers(1, 50),
)
def test_ngrams_are_counted_once_for_any_passage_size(rows, max_words, passage_size):
    texts, langs = (pa.array(column, pa.binary()) for column in zip(*rows))
    ngram_counts, hash_counts = Counter(), Counter()
    for passage in split_passages(texts, langs, max_words, passage_size):
        for length, (starts, hashes) in enumerate(passage.ngrams(max_words), 1):
            hash_counts.update(hashes.tolist())
            columns = (
                column.to_pylist()
                for column in passage.tally(starts, length, np.zeros_like(hashes))
            )
            for _, lang, phrase, count in zip(*columns):
                ngram_counts[lang.decode(), phrase.decode()] += count
    assert ngram_counts == reference_ngram_counts(rows, max_words)
    assert sorted(hash_counts.values()) == sorted(ngram_counts.values())


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=20), max_size=6), st.integers(1, 25)
)
def test_keys_are_counted_in_fixed_size_chunks_regardless_of_batching(
    batches, chunk_size
):
    keys = [key for batch in batches for key in batch]
    chunk_counts = collocations._count_keys_in_chunks(
        (np.array(batch, np.uint64) for batch in batches), chunk_size
    )
    expected = [
        sorted(Counter(keys[start : start + chunk_size]).items())
        for start in range(0, len(keys), chunk_size)
    ]
    assert [list(zip(*counts)) for counts in chunk_counts] == expected


def test_broadcast_bloom_filter_matches_spark_lookup(spark):
    hash_col = xxhash64("id")
    undersized_filter = bloom.BloomFilter.of(
        spark.range(500), hash_col, 500, bits_per_key=4
    )
    spark_result = (
        spark.range(3000)
        .select(
            hash_col.alias("hash"), undersized_filter.may_hold(hash_col).alias("passes")
        )
        .toArrow()
    )
    passes = may_hold(
        broadcast_bloom_filter(undersized_filter).value,
        spark_result["hash"].to_numpy().view(np.uint64),
    )
    assert passes.tolist() == spark_result["passes"].to_pylist()
    assert passes[:500].all() and 500 < passes.sum() < 1500


@pytest.mark.parametrize("filter_bytes", [8, bloom.MAX_FILTER_BYTES])
def test_counts_are_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    counts = reference_ngram_counts((row[1:3] for row in make_repetitive_rows()), 4)
    expected = (
        (lang, phrase, phrase.count(" ") + 1, count)
        for (lang, phrase), count in counts.items()
        if count >= 9
    )
    assert to_multiset(
        frequent_ngrams(
            documents(spark, make_repetitive_rows()), min_count=9, max_words=4
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize("nested_percent, top", [(100, 2000), (40, 7)])
def test_collocations_match_reference_on_edge_case_documents(
    spark, nested_percent, top
):
    collocations_df = mine_collocations(
        documents(spark, make_repetitive_rows()),
        min_count=4,
        nested_percent=nested_percent,
        top=top,
    )
    counts = reference_ngram_counts((row[1:3] for row in make_repetitive_rows()), 5)
    assert to_multiset(collocations_df) == to_multiset(
        reference_collocations(counts, 4, nested_percent, top)
    )


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    n_words = 10**14 + 31
    left = 3 * 10**9 + 1
    right = 7 * 10**9 + 3
    phrase_count = 10**9 + 7
    rows = [
        ("en", "", 0, n_words),
        ("en", "x", 1, left),
        ("en", "y", 1, right),
        ("en", "x y", 2, phrase_count),
    ]
    counts_df = create_df(
        spark, "lang string, phrase string, n_words int, count bigint", rows
    )
    monkeypatch.setattr(
        collocations, "_count", lambda *_: Snapshot.take(counts_df, rows=F.count("*"))
    )
    assert mine_collocations(counts_df).collect() == [
        (
            "en",
            1,
            "x y",
            phrase_count,
            left,
            right,
            n_words,
            1000 * phrase_count * n_words // (left * right),
        )
    ]


def test_sample_corpus_matches_spec(spark, sample_tables):
    assert_matches_spec(
        phrase_collocations(spark, sample_tables), sample_tables, "phrase_collocations"
    )


def test_input_without_words_returns_no_phrases(spark, no_documents):
    assert mine_collocations(no_documents).isEmpty()
    assert frequent_ngrams(
        documents(spark, [(1, None, "en", None), (2, " .", None, None)]), min_count=1
    ).isEmpty()
