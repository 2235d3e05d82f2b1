"""Cutoff selection for rejection rules, with a guaranteed bound on the false rejection rate.

This follows Learn then Test (Angelopoulos et al., 2021). The labelled examples are split in two. The tuning
set orders candidate cutoffs into a sequence of increasingly strict policies, each of which rejects more bad
examples than good ones. The holdout set then tests the policies in order for each stratum, stopping at the
first whose exact binomial upper bound on the false rejection rate exceeds the limit.

Fixed-sequence testing corrects for multiple comparisons, and the significance level is divided among the
strata (Bonferroni correction). The limit therefore holds in all strata simultaneously at the given confidence.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    create_map,
    element_at,
    lit,
    size,
    try_divide,
    when,
)

from clinicmart.functions.columns import any_of
from clinicmart.llm.workers import ship_library
from clinicmart.sources.scratch import snapshot

_Policy = tuple[int, ...]
"""The 1-based index of each rule's active cutoff; 0 disables the rule."""


@dataclass(frozen=True)
class RatioRule:
    """Rejects rows where the ratio ``count / per`` exceeds a cutoff selected from ``candidates``."""

    name: str
    count: str
    per: str
    candidates: Sequence[float]

    def __post_init__(self):
        if not self.candidates or list(self.candidates) != sorted(
            self.candidates, reverse=True
        ):
            raise ValueError(
                f"Rule {self.name} needs candidate cutoffs, from the most lenient down"
            )

    def score(self) -> Column:
        """Return the ratio, or 0 if the denominator is zero or either value is null."""
        return coalesce(try_divide(self.count, self.per), lit(0.0))


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound on a binomial rate at confidence level ``1 - alpha``."""
    if events >= trials:
        return 1.0
    counts = np.arange(events + 1)
    log_binom_coeffs = np.append(
        0.0, np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))
    )
    low, high = 0.0, 1.0
    while high - low > 1e-10:
        rate = (low + high) / 2
        cdf = np.exp(
            log_binom_coeffs
            + counts * math.log(rate)
            + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def select_cutoffs(
    examples: DataFrame,
    rules: Sequence[RatioRule],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Return the certified cutoffs for each stratum that has good holdout examples.

    The examples must be independent, and have ``stratum``, boolean ``good`` and ``held_out``, and the rules'
    columns. The result has ``stratum``, a ``cutoffs`` map keyed by rule name, the number of ``good_examples``
    in the holdout set, and the resulting ``risk_bound``. A stratum with too few examples gets no cutoffs and
    a risk bound of 0.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "The false rejection limit and the confidence must lie between 0 and 1"
        )
    rejected_from = (
        array(*map(_first_cutoff_exceeded, rules))
        .cast("array<int>")
        .alias("rejected_from")
    )
    counts = snapshot(
        examples.groupBy("stratum", "good", "held_out", rejected_from).count()
    )
    policies = _build_policy_sequence(counts.filter(~col("held_out")), rules)

    rejections = (
        F.sum(when(_is_rejected(policy), col("count")).otherwise(0))
        for policy in policies
    )
    strata = (
        counts.filter(col("held_out") & col("good"))
        .groupBy("stratum")
        .agg(
            F.sum("count").alias("good_examples"),
            array(*rejections).alias("rejections"),
        )
    )
    alpha = (1 - confidence) / max(strata.count(), 1)

    @arrow_udf("array<double>")
    def compute_certified_bounds(
        sample_sizes: pa.Array, rejections: pa.Array
    ) -> pa.Array:
        certified = []
        for sample_size, rejection_counts in zip(
            sample_sizes.to_pylist(), rejections.to_pylist()
        ):
            bounds = (
                binomial_upper_bound(rejected, sample_size, alpha)
                for rejected in rejection_counts[1:]
            )
            certified.append(
                [0.0, *takewhile(lambda bound: bound <= max_false_rejection, bounds)]
            )
        return pa.array(certified, pa.list_(pa.float64()))

    ship_library(examples.sparkSession)
    cutoffs_by_policy = array(*(_cutoff_map(policy, rules) for policy in policies))
    return strata.withColumn(
        "bounds", compute_certified_bounds("good_examples", "rejections")
    ).select(
        "stratum",
        element_at(cutoffs_by_policy, size("bounds")).alias("cutoffs"),
        "good_examples",
        element_at("bounds", -1).alias("risk_bound"),
    )


def _first_cutoff_exceeded(rule: RatioRule) -> Column:
    """Return the 1-based index of the most lenient cutoff that rejects a row, or one past the last if none does."""
    return sum(
        ((rule.score() <= cutoff).cast("int") for cutoff in rule.candidates), lit(1)
    )


def _is_rejected(policy: _Policy) -> Column:
    return any_of(
        col("rejected_from")[index] <= level
        for index, level in enumerate(policy)
        if level
    )


def _cutoff_map(policy: _Policy, rules: Sequence[RatioRule]) -> Column:
    entries = [
        (rule.name, float(rule.candidates[level - 1]))
        for rule, level in zip(rules, policy)
        if level
    ]
    return create_map(*(lit(part) for entry in entries for part in entry)).cast(
        "map<string, double>"
    )


def _build_policy_sequence(
    tuning_counts: DataFrame, rules: Sequence[RatioRule]
) -> list[_Policy]:
    """Greedily build a sequence of increasingly strict policies, starting with all rules disabled.

    Each step tightens the rule that rejects the most bad examples per good one. Only counts are collected to
    the driver: at most one row per combination of candidates, regardless of the data size.
    """
    label_sums = (
        F.sum(when(col("good") == label, col("count")).otherwise(0))
        for label in (True, False)
    )
    rows = tuning_counts.groupBy("rejected_from").agg(*label_sums).collect()
    rejected_from = np.array([row[0] for row in rows], int).reshape(
        len(rows), len(rules)
    )
    label_counts = np.array([row[1:] for row in rows], int).reshape(len(rows), 2)

    policies = [(0,) * len(rules)]
    while True:
        policy = policies[-1]
        accepted = (rejected_from > policy).all(axis=1)
        policy_scores = {}
        for index, rule in enumerate(rules):
            for level in range(policy[index] + 1, len(rule.candidates) + 1):
                n_good, n_bad = label_counts[
                    accepted & (rejected_from[:, index] <= level)
                ].sum(axis=0)
                if n_bad > n_good:
                    policy_scores[(*policy[:index], level, *policy[index + 1 :])] = (
                        n_bad / (n_good + 1)
                    )
        if not policy_scores:
            return policies
        policies.append(max(policy_scores, key=policy_scores.get))
