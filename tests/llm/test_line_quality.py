"""All texts in these tests are synthetic, and the low-quality ones are deliberately corrupted."""

import math
import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from clinicmart.llm import chain_crf, line_quality
from clinicmart.llm.chain_crf import (
    ChainCrf,
    compute_length_weights,
    compute_marginals,
    loss_and_gradient,
)
from clinicmart.llm.jobs import read_corpus_table, quality_scores
from clinicmart.llm.line_features import FEATURES, Lines
from clinicmart.llm.line_quality import judge_texts, score_lines, train_line_model
from tests.helpers import to_multiset, get_executed_plan, create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
RANDOM_MODEL = ChainCrf(np.random.default_rng(1).normal(size=(len(FEATURES), 3)), 1.3)
FRAGMENTS = ["a", "a", "Bb", "7", "é漢", "#", ",", ".", " ", " ", "\t", "\n"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


def generate_low_quality_text(seed, n_words=80):
    return (
        generate_text(seed, n_words).replace(" ", "### ")
        if seed % 2
        else generate_text(seed, n_words).upper().replace(" ", "!! ")
    )


def reference_features(line, previous_lines):
    words = line.split()
    trigrams = list(zip(words, words[1:], words[2:]))
    return [
        1,
        *(
            sum(map(line.count, char_class)) / len(line)
            for char_class in ("B", "7", "#", ".", ",")
        ),
        math.log(len(line)),
        math.log(len(line) / len(words)),
        sum(len(word.encode()) <= 3 for word in words) / len(words),
        *(
            (len(ngrams) - len(set(ngrams))) / len(words)
            for ngrams in (words, trigrams)
        ),
        line in previous_lines,
        line[0] == "B",
        line[-1] == ".",
    ]


def reference_crf_inference(text, model):
    """Run brute-force CRF inference by enumerating every label sequence for the text's lines."""
    line_numbers = [
        line_number for line_number, line in enumerate(text.split("\n")) if line.strip()
    ]
    lines = [text.split("\n")[line_number].strip() for line_number in line_numbers]
    feature_scores = [
        np.array(reference_features(line, lines[:index])) @ model.weights
        for index, line in enumerate(lines)
    ]
    padded = [np.zeros(3), *feature_scores, np.zeros(3)]
    unary_scores = [
        current[0] + previous[1] + following[2]
        for previous, current, following in zip(padded, padded[1:], padded[2:])
    ]
    label_sequences = np.array(list(product((0, 1), repeat=len(lines))))
    potentials = np.exp(
        label_sequences @ unary_scores
        + model.coupling * (np.diff(label_sequences) == 0).sum(axis=1)
    )
    marginals = potentials @ label_sequences / potentials.sum()
    score = np.average(marginals, weights=list(map(len, lines))) if lines else 0.0
    bad_lines = [
        line_number
        for line_number, probability in zip(line_numbers, marginals)
        if probability < 0.5
    ]
    return {
        "score": pytest.approx(score, abs=1e-8),
        "n_lines": len(lines),
        "bad_lines": bad_lines,
    }


def to_sliced_arrow_array(texts):
    return pa.array([b"another text", *(text.encode() for text in texts)], pa.binary())[
        1:
    ]


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, max_size=5))
def test_scores_match_brute_force_inference(texts):
    expected = [reference_crf_inference(text, RANDOM_MODEL) for text in texts]
    assert (
        judge_texts(to_sliced_arrow_array(texts), RANDOM_MODEL).to_pylist() == expected
    )


def test_long_chain_marginals_are_independent_of_block_size(monkeypatch):
    rng = np.random.default_rng(2)
    unary_scores = rng.normal(size=500) * rng.choice([0.1, 3, 900], 500)
    coupling = np.append(0, rng.normal(2, 3, 499))
    expected = compute_marginals(unary_scores, coupling)
    monkeypatch.setattr(chain_crf, "_STEPS_AT_ONCE", 1)
    assert np.allclose(compute_marginals(unary_scores, coupling), expected, atol=1e-9)


def test_gradient_matches_finite_differences():
    lines = Lines(
        to_sliced_arrow_array(
            [
                generate_text(1, 40),
                generate_low_quality_text(2, 30),
                "x",
                f"{generate_text(3, 20)}\n{generate_low_quality_text(3, 20)}",
            ]
        )
    )
    rng = random.Random(3)
    ((features, lengths),) = lines.described()
    data = (
        features,
        compute_length_weights(lengths, lines.owners),
        lines.owners,
        np.array([1, 0, 1, 0.5]),
    )
    params = np.array([rng.gauss(0, 0.1) for _ in range(3 * len(FEATURES))] + [0.8])
    deltas = np.eye(len(params)) * 1e-5
    numerical_gradient = [
        (
            loss_and_gradient(params + delta, *data)[0]
            - loss_and_gradient(params - delta, *data)[0]
        )
        / 2e-5
        for delta in deltas
    ]
    assert np.allclose(
        loss_and_gradient(params, *data)[1], numerical_gradient, atol=1e-5
    )


@pytest.fixture(scope="module")
def examples(spark):
    docs = create_numbered_documents(
        spark,
        [
            generate_low_quality_text(seed) if seed % 5 < 2 else generate_text(seed)
            for seed in range(200)
        ],
    )
    return docs, create_df(
        spark, LABELS_SCHEMA, [(seed, int(seed % 5 >= 2)) for seed in range(200)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_line_model(*examples)


def test_model_trained_on_document_labels_detects_bad_lines(spark, model):
    mixed_text = "\n".join(
        [
            generate_text(501, 48),
            "",
            generate_low_quality_text(503, 36),
            generate_text(502, 48),
        ]
    )
    scored_df = score_lines(create_numbered_documents(spark, [mixed_text]), model)
    (row,) = scored_df.collect()
    assert (row.n_lines, row.bad_lines) == (11, [5, 6, 7])
    assert row.score == pytest.approx(
        1 - len(generate_low_quality_text(503, 36)) / len(mixed_text), abs=0.05
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_detects_bad_lines_at_end_of_very_long_text(model):
    (result,) = judge_texts(
        to_sliced_arrow_array(
            [f"{generate_text(1, 12)}\n" * 70_000 + generate_low_quality_text(1, 24)]
        ),
        model,
    ).to_pylist()
    assert (result["n_lines"], result["bad_lines"]) == (70_002, [70_000, 70_001])


@pytest.mark.parametrize(
    "bounds, lines", [({"max_examples": 30}, 30 * 7), ({"max_lines": 150}, 21 * 7)]
)
def test_training_uses_whole_documents_within_size_limits(
    examples, monkeypatch, bounds, lines
):
    monkeypatch.setattr(
        line_quality, "fit_chain", lambda features, *args: len(features)
    )
    assert train_line_model(*examples, **bounds) == lines


def test_holdout_predictions_are_accurate_without_label_leakage(spark, sample_tables):
    scores = quality_scores(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_tables, "labels")
    }
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and labels_by_id.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    is_held_out = col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    tables = {
        "documents": read_corpus_table(spark, sample_tables)
        .select("doc_id", "text")
        .repartition(5),
        "labels": read_corpus_table(spark, sample_tables, "labels").filter(
            ~is_held_out
        ),
    }
    assert to_multiset(quality_scores(spark, tables)) == to_multiset(scores)


def test_handles_edge_case_documents_and_labels(spark, odd_documents):
    label_rows = [
        (1, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (None, 1),
        (6, 1),
        (8, 0),
        (9, None),
        (10, 1),
        (77, 0),
    ]
    labels = create_df(spark, LABELS_SCHEMA, label_rows)
    docs = odd_documents.withColumn("score", lit("old"))
    scored_rows = score_lines(docs, train_line_model(docs, labels)).collect()
    assert to_multiset(row[:-3] for row in scored_rows) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert [row[-3:] for row in scored_rows if not (row.text or "").strip()] == [
        (0, 0, [])
    ] * 4
    scores = {row.doc_id: row.score for row in scored_rows}
    assert scores[1] > 0.9 and scores[2] < 0.1


def test_handles_empty_tables(spark, no_documents):
    tables = {
        "documents": create_numbered_documents(spark, [generate_text(1), ""]),
        "labels": create_df(spark, LABELS_SCHEMA, []),
    }
    assert to_multiset(
        quality_scores(spark, tables).select("score", "predicted")
    ) == to_multiset([(0.5, 1), (0.0, 0)])
    assert quality_scores(
        spark,
        {
            "documents": no_documents,
            "labels": create_df(spark, LABELS_SCHEMA, [(1, 1)]),
        },
    ).isEmpty()
