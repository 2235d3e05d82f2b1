"""Tests for URL filtering. All URLs are synthetic."""

import math
import random

import pytest

from clinicmart.llm.jobs import url_verdicts
from clinicmart.llm.url_filter import classify_urls, train_url_model
from tests.helpers import to_multiset, get_executed_plan, create_df

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "verdict string, host string, path string"


@pytest.fixture(scope="module")
def rules(spark):
    rule_rows = [
        ("allow", "com", "/"),
        ("block", "example.com", "/en/"),
        ("allow", "www.example.com", "/en/"),
    ]
    return create_df(
        spark,
        RULES_SCHEMA,
        [
            *rule_rows,
            ("block", "net", "/es/"),
            ("allow", "net", "/es/"),
            ("block", None, ""),
        ],
    )


def generate_urls(seed, count):
    """Generate labelled URLs with distinct hosts and a keyword in the host or path that predicts the label."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        blocked = rng.random() < 0.3
        keyword = rng.choice(
            ["casino", "pills", "betting"]
            if blocked
            else ["garden", "library", "weather"]
        )
        host_prefix = "".join(rng.choices("abcdefghiklmnoprstu", k=6))
        rows.append(
            (
                rng.choice(
                    [
                        f"https://{host_prefix}{keyword}.example/a",
                        f"http://{host_prefix}.example/{keyword}/1",
                    ]
                ),
                blocked,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        create_df(
            spark,
            LABELLED_URLS_SCHEMA,
            [*generate_urls(1, 400), (None, True), ("http://a.example", None)],
        )
    )


def test_model_classifies_unseen_hosts_without_shuffle_or_python_udf(spark, model):
    classified_df = classify_urls(
        create_df(spark, LABELLED_URLS_SCHEMA, generate_urls(2, 300)), model
    )
    rows = classified_df.collect()
    assert sum((row.verdict == "block") == row.blocked for row in rows) >= 0.97 * len(
        rows
    )
    assert "Exchange" not in get_executed_plan(
        classified_df
    ) and "Python" not in get_executed_plan(classified_df)


def test_rule_overrides_model_and_long_urls_are_not_truncated(spark, model, rules):
    urls = [
        "http://casino.example/casino/",
        "http://casino.com/casino/",
        "http://a.example/" + "z" * 200_000,
    ]
    pages_df = create_df(
        spark,
        "url string, score string",
        [(url, "x") for url in [*urls, urls[2] + "/casino/pills/"]],
    )
    # Without the coalesce, Spark would score these few rows on the driver and never send the model to a task.
    rows = classify_urls(pages_df.coalesce(1), model, rules).collect()
    assert [row.verdict for row in rows] == ["block", "allow", "allow", "block"]
    assert rows[1].score > 0.5


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, rules):
    expected = {
        "https://WWW.Example.COM/en/A?q=/x#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "ftp://net/es/://x.com/": ("net", "/es/://x.com/", "net/es/", "block"),
        "http://É.net:80/es/\n": ("É.net:80", "/es/\n", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_df(
        spark,
        "url string, host int, row int",
        [(url, 1, 2) for url in [*expected, None]],
    )
    classified_df = classify_urls(pages_df, None, rules)
    assert classified_df.columns == [
        "url",
        "row",
        "host",
        "path",
        "rule",
        "verdict",
        "score",
    ]
    assert to_multiset(classified_df) == to_multiset(
        (url, 2, *expected[url], 0.0) for url in [*expected, None]
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([False, True], "block")]
)
def test_handles_empty_single_class_and_conflicting_labels(spark, labels, verdict):
    labelled_df = create_df(
        spark,
        LABELLED_URLS_SCHEMA,
        [("http://a.example/", blocked) for blocked in labels],
    )
    pages_df = create_df(
        spark, "page_id bigint, url string", [(None, "http://b.example/")]
    )
    assert [row.verdict for row in url_verdicts(pages_df, labelled_df).collect()] == [
        verdict
    ]


def test_empty_input_returns_no_rows(spark, model, rules):
    assert classify_urls(create_df(spark, "url string", []), model, rules).isEmpty()


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(3)

    def generate_host_and_path(max_labels, max_path_chars):
        labels = [str(rng.randrange(12)) for _ in range(rng.randint(2, max_labels))]
        return ".".join(labels), "/" + "".join(
            rng.choices("ab/", k=rng.randint(1, max_path_chars))
        )

    rule_rows = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4, 6))
        for _ in range(100_000)
    ]
    host_path_pairs = [*(generate_host_and_path(5, 8) for _ in range(30)), ("7", "/a")]
    expected = []
    for host, path in host_path_pairs:
        matching_rules = [
            rule
            for rule in rule_rows
            if path.startswith(rule[2]) and f".{host}".endswith(f".{rule[1]}")
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                best_rule and best_rule[1] + best_rule[2],
                best_rule[0] if best_rule else "allow",
            )
        )
    pages_df = create_df(
        spark,
        "url string",
        [(f"http://{host}{path}",) for host, path in host_path_pairs],
    )
    assert to_multiset(
        classify_urls(pages_df, None, create_df(spark, RULES_SCHEMA, rule_rows)).drop(
            "url", "score"
        )
    ) == to_multiset(expected)


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(
            create_df(spark, "url string", []),
            None,
            create_df(spark, RULES_SCHEMA, [("deny", "com", "/")]),
        )


def test_score_is_sigmoid_of_summed_ngram_weights(spark, model):
    hashing_tf, lr_model = model.stages
    for row in classify_urls(
        create_df(spark, LABELLED_URLS_SCHEMA, [*generate_urls(4, 3), (None, False)]),
        model,
    ).collect():
        padded_parts = {"h": f"^{row.host}$", "p": f"^{row.path}$"}
        ngram_specs = (
            (prefix, text, size)
            for prefix, text in padded_parts.items()
            for size in (3, 4, 5)
        )
        ngrams = {
            prefix + text[i : i + size]
            for prefix, text, size in ngram_specs
            for i in range(len(text) - size + 1)
        }
        margin = (
            lr_model.intercept
            + lr_model.coefficients.toArray()[
                list(set(map(hashing_tf.indexOf, ngrams)))
            ].sum()
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)))
