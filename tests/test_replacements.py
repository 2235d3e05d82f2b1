"""Compare indexed string replacement with a reference implementation that applies every rule in order."""

import random
import re

import pytest
from pyspark.sql.functions import col, format_string, upper

from clinicmart.operators.replacements import replace_in_order
from clinicmart.sources import sizing
from tests.helpers import create_df, capture_plans

ENTRIES_SCHEMA = "position int, old string, new string"


def run_replacements(spark, values, rules):
    text_df = create_df(spark, "text string", [(value,) for value in values])
    replaced = dict(
        replace_in_order(
            text_df, "text", create_df(spark, ENTRIES_SCHEMA, rules), "result"
        ).collect()
    )
    return [replaced.get(value, value) for value in values]


def reference_replace(value, rules):
    for _, old, new in sorted(rules):
        if value and old and new is not None:
            value = re.sub(re.escape(old), lambda _: new, value, flags=re.IGNORECASE)
    return value


@pytest.mark.parametrize("limit, count", [(sizing.MAX_BROADCAST_BYTES, 150), (10, 8)])
def test_chained_overlapping_and_duplicate_rules_match_reference(
    spark, monkeypatch, limit, count
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", limit)
    rng = random.Random(count)

    def make_text(*lengths):
        return "".join(rng.choices("aAbéÉ$\\.", k=rng.choice(lengths)))

    rules = [
        (position, make_text(1, 2, 2, 3), make_text(0, 1, 2, 2))
        for position in rng.sample(range(-200, 200), count)
    ]
    rules += [(300, None, "x"), (301, "", "x"), (302, "a", None)]
    values = [None, "", *(make_text(1, 3, 9) for _ in range(80))]
    assert run_replacements(spark, values, rules) == [
        reference_replace(value, rules) for value in values
    ]


def test_each_rule_applies_to_output_of_earlier_rules(spark):
    rules = [(1, "b", "c"), (2, "a", "b"), (3, "bc", "done"), (4, "A", "unreached")]
    assert run_replacements(spark, ["a", "Ab", "x"], rules) == ["b", "done", "x"]
    assert run_replacements(spark, ["a"], []) == ["a"]


def test_long_rule_chain_completes_in_few_passes(spark, scratch):
    chained_rules = [
        (number, f"<{number}>", f"<{number + 1}>") for number in range(500)
    ]
    assert run_replacements(spark, ["x<0>y", "<499><3>"], chained_rules) == [
        "x<500>y",
        "<500><500>",
    ]
    assert scratch.after_each_write == [1, 2, 3, 3, 3] and scratch.held() == 1


def test_scales_to_large_rule_list(spark):
    """A linear scan of the rules for every value would take 2.5 billion steps."""
    id_string = col("id").cast("string")
    rules_df = (
        spark.range(50_000)
        .select("id", format_string("e%s;", id_string), id_string)
        .toDF("position", "old", "new")
    )
    text_df = rules_df.select(upper("old").alias("text"))
    result, plans = capture_plans(
        lambda: replace_in_order(text_df, "text", rules_df, "result")
    )
    assert result.filter("text = concat('E', result, ';')").count() == 50_000
    assert len(plans) == 4
