"""Compare decision table results with a reference implementation that evaluates every rule in order."""

import random
import re
from collections import namedtuple
from itertools import product

import pytest
from pyspark.sql.functions import array, col, format_string

from clinicmart.operators.rules import apply_rules, compute_rule_coverage
from tests.helpers import to_multiset, create_df, capture_plans

RULES_SCHEMA = "rule_id bigint, tests array<string>, outcome string"
Rule = namedtuple("Rule", "rule_id tests outcome")

VALUES = [None, "", "a_c", "ABC ", "a\\c", "a\nc", "<null>", "50%", "é"]
ROWS = list(product(VALUES, repeat=2))
MATCH_PATTERNS = [
    "<NULL> ",
    "",
    "a_c",
    "abc  ",
    "a\\c",
    "a%c",
    "%_%",
    "%\\%",
    "É",
    "nothing",
    "nothing%",
]


def generate_rules(count):
    rng = random.Random(count)
    return [
        Rule(
            i * 2,
            [rng.choice(MATCH_PATTERNS), rng.choice([None, "%", *MATCH_PATTERNS * 3])],
            rng.choice([None, str(i)]),
        )
        for i in range(count)
    ]


def passes(test, value):
    if test is None:
        return True
    test = test.lower().rstrip(" ")
    if test == "<null>" or value is None:
        return test == "<null>" and value is None
    return bool(
        re.fullmatch(
            ".*".join(map(re.escape, test.split("%"))),
            value.lower().rstrip(" "),
            re.DOTALL,
        )
    )


def find_matching_rules(rules, row):
    return [rule for rule in rules if all(map(passes, rule.tests, row))]


@pytest.mark.parametrize("count", [0, 5, 63, 64, 200])
def test_applies_first_matching_rule(spark, count):
    rules = generate_rules(count)
    expected = [
        (*row, next((rule.outcome for rule in find_matching_rules(rules, row)), None))
        for row in ROWS
    ]
    input_df = create_df(spark, "a string, b string", ROWS)
    rules_df = create_df(spark, RULES_SCHEMA, rules[::-1])
    assert to_multiset(
        apply_rules(input_df, rules_df, ["a", "b"], "code")
    ) == to_multiset(expected)


@pytest.mark.parametrize("count", [0, 63, 200])
def test_coverage_counts_total_and_first_matches(spark, count):
    rules = generate_rules(count)
    matches_per_row = [find_matching_rules(rules, row) for row in ROWS]
    expected = [(None, None, matches_per_row.count([]), matches_per_row.count([]))]
    for rule in rules:
        match_count = sum(rule in matches for matches in matches_per_row)
        first_match_count = sum(matches[:1] == [rule] for matches in matches_per_row)
        expected.append((rule.rule_id, rule.outcome, match_count, first_match_count))
    input_df = create_df(spark, "a string, b string", ROWS)
    rules_df = create_df(spark, RULES_SCHEMA, rules)
    assert to_multiset(
        compute_rule_coverage(input_df, rules_df, ["a", "b"])
    ) == to_multiset(expected)


def test_rules_without_index_key_are_evaluated_for_every_row(spark):
    rules = [
        (1, ["%%", "%"], "both"),
        (2, [None, "%a long%tail"], "tail"),
        (3, [None, None], "any"),
    ]
    rows = [("", "x"), (None, "Such a LONG tail "), (None, "a long tai"), (None, None)]
    result_df = apply_rules(
        create_df(spark, "a string, b string", rows),
        create_df(spark, RULES_SCHEMA, rules),
        ["a", "b"],
        "code",
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, code) for row, code in zip(rows, ["both", "tail", "any", "any"])
    )


def test_plan_size_and_per_row_cost_do_not_grow_with_rule_count(spark):
    """Evaluating every rule against every row would require 900 million comparisons."""

    def measure_plan_size(rule_count):
        id_string = col("id").cast("string")
        rules_df = spark.range(rule_count).select(
            "id", array(format_string("%%visit %s;%%", id_string)), id_string
        )
        input_df = spark.range(30_000).withColumn(
            "a", format_string("First VISIT %s; seen", id_string)
        )
        result_df, plans = capture_plans(
            lambda: apply_rules(input_df, rules_df.toDF(*Rule._fields), ["a"], "code")
        )
        assert result_df.filter(col("code") == id_string).count() == rule_count
        return len("".join(plans))

    assert measure_plan_size(30_000) < 1.1 * measure_plan_size(80)
