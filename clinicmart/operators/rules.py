"""Ordered decision tables in which the first matching rule wins.

Each rule is a row with a ``rule_id`` that sets its order, ``tests`` with one condition per input column, and an
``outcome``. A null test matches anything, and ``<null>`` matches only null. Any other test must match the whole
value, ignoring case and trailing spaces, with ``%`` as a wildcard.

Each rule is indexed by one necessary condition: an exact value or a byte n-gram that the value must contain,
whichever is shared by the fewest other rules. Each distinct combination of input values is joined to the index,
and only the resulting candidate rules are evaluated. Neither the query plan nor the cost per row therefore grows
with the number of rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    desc_nulls_first,
    explode,
    flatten,
    inline_outer,
    isnotnull,
    lit,
    min_by,
    row_number,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clinicmart.functions.coding import first_match
from clinicmart.functions.columns import ColumnOrName, is_true, sums
from clinicmart.functions.text import byte_ngrams, fold, text_like
from clinicmart.operators.joins import skew_join
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.sizing import (
    broadcast_if_small,
    materialise_for_join,
    snapshot_with_size,
)

NULL_SENTINEL = "<null>"

_ANCHOR_BYTES = 6
_IS, _CONTAINS = 0, 1
_CATCH_ALL_KEY = 0


def apply_rules(
    df: DataFrame, rules: DataFrame, input_cols: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add the outcome of the first rule that each row matches, or null if it matches none.

    ``df`` is read twice, so it should be materialised. It is not shuffled if it has few distinct input combinations.
    """
    keyed = df.withColumn("_values", array(*map(fold, input_cols)))
    matches = _match_rules(keyed.select("_values").distinct(), rules)
    outcomes = matches.groupBy("_values").agg(
        min_by("outcome", "rule_id").alias(output_col)
    )
    return skew_join(keyed, materialise_for_join(outcomes), ["_values"], "left").drop(
        "_values"
    )


def compute_rule_coverage(
    df: DataFrame, rules: DataFrame, input_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the ``rule_id``, ``outcome``, ``rows_matched`` and ``rows_won`` of every rule.

    An extra row with a null ``rule_id`` reports the number of unmatched rows in both count columns.
    """
    combinations = snapshot(
        df.groupBy(array(*map(fold, input_cols)).alias("_values")).agg(
            count("*").alias("rows")
        )
    )
    match_rank = row_number().over(
        Window.partitionBy("_values").orderBy(asc_nulls_last("rule_id"))
    )
    coverage = (
        _match_rules(combinations, rules)
        .unionByName(combinations, allowMissingColumns=True)
        .withColumn("rows_won", when(match_rank == 1, col("rows")))
        .withColumn(
            "rows_matched",
            when(isnotnull("rule_id"), col("rows")).otherwise(col("rows_won")),
        )
    )
    for placeholders in (
        rules.select("rule_id", "outcome"),
        df.sparkSession.range(1).select(),
    ):
        coverage = coverage.unionByName(placeholders, allowMissingColumns=True)
    count_cols = ["rows_matched", "rows_won"]
    return (
        coverage.groupBy("rule_id", "outcome")
        .agg(*sums(*count_cols))
        .fillna(0, count_cols)
    )


def _match_rules(combinations: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each combination to the ``rule_id`` and ``outcome`` of every rule that it matches."""
    index = snapshot_with_size(_build_rule_index(rules), lengths=collect_set("length"))
    lengths = lit(sorted(index.totals["lengths"])).cast("array<int>")

    def build_lookup_keys(value: Column, col_index: Column) -> Column:
        anchors = flatten(
            transform(
                lengths, lambda length: byte_ngrams(coalesce(value, lit("")), length)
            )
        )
        exact_key = _key(col_index, _IS, coalesce(value, lit(NULL_SENTINEL)))
        return array_append(
            transform(anchors, lambda anchor: _key(col_index, _CONTAINS, anchor)),
            exact_key,
        )

    keys = array_union(
        flatten(transform("_values", build_lookup_keys)),
        array(lit(_CATCH_ALL_KEY).cast("bigint")),
    )
    candidates = combinations.withColumn("key", explode(keys)).join(
        broadcast_if_small(index), "key"
    )
    matches = candidates.filter(
        ~array_contains(zip_with("tests", "_values", _matches_condition), False)
    )
    return matches.select(*combinations.columns, "rule_id", "outcome")


def _build_rule_index(rules: DataFrame) -> DataFrame:
    """Return one row per rule with its index ``key`` and, for substring keys, the n-gram ``length`` in bytes."""

    def build_entry(key: Column, length: Column | None = None) -> Column:
        return struct(key.alias("key"), lit(length).cast("int").alias("length"))

    def build_candidate_entries(test: Column, col_index: Column) -> Column:
        literals = array_remove(split(test, "%"), "")
        anchors = flatten(
            transform(
                literals, lambda literal: byte_ngrams(literal, lit(_ANCHOR_BYTES))
            )
        )
        ngram_entries = transform(
            anchors,
            lambda anchor: build_entry(
                _key(col_index, _CONTAINS, anchor), F.length(anchor)
            ),
        )
        exact_entries = array(build_entry(_key(col_index, _IS, test)))
        return first_match(
            [(test.isNull(), array()), (test.contains("%"), ngram_entries)],
            exact_entries,
        )

    candidates = (
        rules.select("rule_id", transform("tests", fold).alias("tests"), "outcome")
        .select("*", inline_outer(flatten(transform("tests", build_candidate_entries))))
        .fillna(_CATCH_ALL_KEY, ["key"])
        .withColumn("shared_by", count("*").over(Window.partitionBy("key")))
    )
    return top_n_per_key(
        candidates, ["rule_id"], ["shared_by", desc_nulls_first("length"), "key"]
    ).drop("shared_by")


def _key(col_index: Column, match_type: int, text: Column) -> Column:
    """Compute an index key. Hash collisions only cause an unnecessary rule evaluation."""
    return xxhash64(col_index, lit(match_type), text)


def _matches_condition(test: Column, value: Column) -> Column:
    like_match = text_like(value, test)
    cases = [
        (test.isNull(), lit(True)),
        (test == NULL_SENTINEL, value.isNull()),
        (test.contains("%"), like_match),
    ]
    return is_true(first_match(cases, test == value))
