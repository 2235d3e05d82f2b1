import random
import re
from collections import Counter
from functools import partial
from itertools import takewhile
from math import comb
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from clinicmart.llm.jobs import quality_verdicts
from clinicmart.llm.quality import assess_quality, text_signals
from clinicmart.llm.risk_control import RatioRule, binomial_upper_bound, select_cutoffs
from tests.helpers import to_multiset, create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_quality_signals(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"a \n\r\x0b\x1c\xa0é😀#|", "a b ", "b\n"]), max_size=40
    ).map("".join)
)
def test_signals_match_reference(text):
    assert text_signals(text.encode())[:5] == reference_quality_signals(text)


@pytest.mark.parametrize(("events", "trials"), [(0, 1), (0, 59), (3, 200), (40, 41)])
def test_binomial_cdf_at_upper_bound_equals_significance_level(events, trials):
    rate = binomial_upper_bound(events, trials, 0.05)
    cdf = sum(
        comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(events + 1)
    )
    assert cdf == pytest.approx(0.05, rel=1e-6)
    assert binomial_upper_bound(trials, trials, 0.05) == 1


def test_each_stratum_uses_only_cutoffs_certified_on_its_holdout(spark):
    tuning = {
        ("any", True, 0): 100,
        ("any", True, 2): 3,
        ("any", False, 2): 10,
        ("any", False, 6): 20,
    }
    holdout = {
        ("plain", True, 0): 200,
        ("plain", True, 2): 2,
        ("mathematical", True, 0): 180,
        ("mathematical", True, 2): 20,
        # Enough samples to certify a single stratum, but not after Bonferroni correction for four.
        ("scarce", True, 0): 70,
        (None, True, 0): 90,
    }
    rows = [
        (*example, 10, held_out)
        for held_out, examples in ((False, tuning), (True, holdout))
        for example in Counter(examples).elements()
    ]
    examples = create_df(
        spark,
        "stratum string, good boolean, symbols int, words int, held_out boolean",
        rows,
    )
    cutoffs_df = select_cutoffs(
        examples,
        [RatioRule("ratio", "symbols", "words", (0.9, 0.5, 0.3, 0.1))],
        0.05,
        0.95,
    )
    by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert {stratum: row.cutoffs for stratum, row in by_stratum.items()} == {
        "plain": {"ratio": 0.1},
        "mathematical": {"ratio": 0.5},
        "scarce": {},
        None: {"ratio": 0.1},
    }
    assert by_stratum["plain"].risk_bound == pytest.approx(
        binomial_upper_bound(2, 202, 0.05 / 4)
    )
    assert binomial_upper_bound(0, 70, 0.05) < 0.05


def test_verdicts_agree_with_held_out_labels(spark, data_root):
    corpus_dir = data_root / "sf0.1"
    labels = {row["doc_id"]: row["quality"] for row in read_rows(corpus_dir, "labels")}
    holdout_ids = set(sorted(labels)[::3])
    train_labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [label for label in labels.items() if label[0] not in holdout_ids],
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    verdicts = (
        quality_verdicts(spark, {"documents": docs, "labels": train_labels_df})
        .filter("NOT base_failed")
        .collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept) for row in verdicts if row.doc_id in holdout_ids
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_base_rules_apply_to_edge_case_documents_and_labels(spark):
    half_repeated = generate_text(31, 50) + " a b c d e" * 10
    boundary_texts = [
        generate_text(30, 49),
        generate_text(30, 50),
        half_repeated,
        half_repeated + " a",
    ]
    rows = make_edge_case_rows() + [
        (20 + index, text, "en", "web") for index, text in enumerate(boundary_texts)
    ]
    labels = create_df(
        spark, LABELS_SCHEMA, [(1, 1), (1, 0), (None, 1), (3, None), (2, 1), (999, 0)]
    )
    assessment = assess_quality(documents(spark, rows), labels)

    signals = [reference_quality_signals(row[1] or "") for row in rows]
    passes = [
        doc_signals[0] >= 50 and 2 * doc_signals[4] <= doc_signals[0]
        for doc_signals in signals
    ]
    assert passes[-4:] == [False, True, True, False]
    assert to_multiset(
        (*row[:6], row.base_failed, row.kept) for row in assessment.verdicts().collect()
    ) == to_multiset(
        (row[0], *doc_signals, not passed, passed)
        for row, doc_signals, passed in zip(rows, signals, passes)
    )
    assert to_multiset(assessment.kept_documents()) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row, passed in zip(rows, passes) if passed
    )


def test_empty_documents_and_labels_return_no_rows(spark, no_documents):
    assert quality_verdicts(
        spark,
        {"documents": no_documents, "labels": create_df(spark, LABELS_SCHEMA, [])},
    ).isEmpty()


def test_cutoffs_match_row_by_row_reference(spark):
    rng = random.Random(1)
    rules = [
        RatioRule("x", "x", "n", (0.8, 0.6, 0.4)),
        RatioRule("y", "y", "n", (0.9, 0.5)),
    ]
    stratum_means = {"calm": 8, "noisy": 20, None: 40}
    rows = []
    for stratum, is_good in (
        (stratum, rng.random() < 0.6) for stratum in [*stratum_means] * 800
    ):
        scores = (
            int(
                rng.expovariate(1 / stratum_means[stratum])
                if is_good
                else rng.uniform(0, 130)
            )
            for _ in rules
        )
        rows.append(
            Row("stratum", "good", "held_out", "x", "y", "n")(
                stratum, is_good, rng.random() < 0.7, *scores, 100
            )
        )

    def count_rejected_by_label(policy, examples):
        return Counter(
            row.good
            for row in examples
            if any(row[name] / 100 > policy[name] for name in policy)
        )

    def select_next_policy(policy):
        tuning = [row for row in rows if not row.held_out]
        scored_policies = []
        for name, cutoff in (
            (rule.name, cutoff) for rule in rules for cutoff in rule.candidates
        ):
            newly_rejected = count_rejected_by_label(
                policy | {name: cutoff}, tuning
            ) - count_rejected_by_label(policy, tuning)
            if newly_rejected[False] > newly_rejected[True]:
                scored_policies.append(
                    (
                        newly_rejected[False] / (newly_rejected[True] + 1),
                        policy | {name: cutoff},
                    )
                )
        return max(scored_policies, key=itemgetter(0))[1] if scored_policies else None

    def is_certified(stratum, policy):
        holdout = [
            row for row in rows if row.held_out and row.good and row.stratum == stratum
        ]
        trials = len(holdout)
        lower_tail = range(count_rejected_by_label(policy, holdout)[True] + 1)
        return sum(
            comb(trials, count) * 0.1**count * 0.9 ** (trials - count)
            for count in lower_tail
        ) <= 0.05 / len(stratum_means)

    policies = [{}]
    while next_policy := select_next_policy(policies[-1]):
        policies.append(next_policy)
    expected = {
        stratum: list(takewhile(partial(is_certified, stratum), policies))[-1]
        for stratum in stratum_means
    }
    examples = create_df(
        spark,
        "stratum string, good boolean, held_out boolean, x int, y int, n int",
        rows,
    )
    assert (
        dict(
            select_cutoffs(examples, rules, 0.1, 0.95)
            .select("stratum", "cutoffs")
            .collect()
        )
        == expected
    )
    assert expected["calm"] != expected[None]
