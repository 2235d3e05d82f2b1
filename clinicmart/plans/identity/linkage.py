"""Probabilistic record linkage for patients who re-registered without a shared identifier.

Record pairs are scored using the Fellegi-Sunter model (1969). Each attribute's agreement rate is estimated
from past merges, so a surname or address mismatch carries a small penalty and a birth date mismatch a
large one. Agreement is weighted by frequency, so rarer values score higher.

Mismatches can only lower a score, so a pair qualifies only if its matching attributes alone meet the threshold.
Each record gets a blocking key for every minimal attribute subset that meets it, and all records in a block
are compared. This finds every qualifying pair without comparing records that share only a common name.
"""

import math
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    getbit,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from clinicmart.functions.columns import all_not_null, all_of
from clinicmart.operators.joins import skew_join
from clinicmart.operators.products import product_join
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.plans.identity.profiles import (
    PROFILE_ATTRIBUTES,
    build_patient_profiles,
)
from clinicmart.sources.scratch import snapshot
from clinicmart.sources.sizing import broadcast_if_small
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse

# Records that agree on any three of these attributes are a high-confidence match.
IDENTIFYING_ATTRIBUTES = ("forename", "surname", "dob", "postcode")

# Prior agreement rate for each attribute, and the prior's weight as a pseudo-count of merges.
_ASSUMED_AGREEMENT, _ASSUMED_MERGES = 0.9, 2


def fuzzy_patient_linkage(
    spark: SparkSession,
    source: Source,
    *,
    min_probability: float = 0.5,
    output: Output = None,
) -> DataFrame:
    """Propose merges between patient records not linked by an identifier, with the evidence for each match.

    Returns one row per proposed pair of people, with a record for each and their matching attributes (always
    at least one). Records with identical attributes are linked to the first such record, which represents
    them in all other pairs. The estimated model parameters are published to the ``agreement_rates`` table.
    """
    profiles = snapshot(build_patient_profiles(Warehouse(spark, source)))
    person_values = profiles.unpivot(
        "person_key", list(PROFILE_ATTRIBUTES), "detail", "value"
    ).filter(isnotnull("value"))
    person_values = snapshot(
        person_values.groupBy("person_key", "detail", "value").count()
    )
    frequencies = person_values.groupBy("detail", "value").agg(
        count("*").alias("holders")
    )
    rates = (
        Store(spark, output)
        .table("agreement_rates")
        .replace(_estimate_agreement_rates(person_values, frequencies))
        .read()
    )
    prior_odds = _estimate_unmerged_duplicates(profiles) / max(
        profiles.count() ** 2 / 2, 1.0
    )

    def to_probability(likelihood_ratio: Column) -> Column:
        return F.round(1 - 1 / (1 + likelihood_ratio * prior_odds), 9)

    records = snapshot(_compute_match_weights(profiles, frequencies, rates))
    pairs = _generate_candidate_pairs(
        records, lambda ratio: to_probability(ratio) >= min_probability
    )
    record = greatest("one.record", "other.record")
    matched_record = least("one.record", "other.record")
    agreement = {
        name: col(f"one.{name}.value") == col(f"other.{name}.value")
        for name in PROFILE_ATTRIBUTES
    }
    likelihood_ratio = math.prod(
        when(agrees, col(f"one.{name}.if_shared"))
        .when(~agrees, col(f"one.{name}.if_not"))
        .otherwise(1.0)
        for name, agrees in agreement.items()
    )
    scored = pairs.filter(record["person_key"] != matched_record["person_key"]).select(
        array(record["person_key"], matched_record["person_key"]).alias("people"),
        record["patient_key"].alias("patient_key"),
        matched_record["patient_key"].alias("matched_patient_key"),
        concat_ws(
            "+", *(when(agrees, name) for name, agrees in agreement.items())
        ).alias("matched_on"),
        to_probability(likelihood_ratio).alias("probability"),
    )
    matches = scored.filter(col("probability") >= min_probability)
    return top_n_per_key(
        matches, ["people"], [desc("probability"), "patient_key", "matched_patient_key"]
    ).drop("people")


def _estimate_agreement_rates(
    person_values: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Estimate each attribute's agreement probability for matches (m, ``rate``) and non-matches (u, ``chance``).

    Each person has equal weight, regardless of their record count.
    """
    n_records = col("count").cast("double")
    agreement = try_divide(
        F.sum(n_records * (n_records - 1)), F.sum(n_records) * (F.sum(n_records) - 1)
    )
    person_agreement = person_values.groupBy("detail", "person_key").agg(
        agreement.alias("agreement")
    )
    smoothed_sum = zeroifnull(F.sum("agreement")) + _ASSUMED_AGREEMENT * _ASSUMED_MERGES
    m_probs = person_agreement.groupBy("detail").agg(
        count("agreement").alias("people"),
        (smoothed_sum / (count("agreement") + _ASSUMED_MERGES)).alias("rate"),
    )
    chance_agreement = F.sum(F.pow("holders", 2)) / F.pow(F.sum("holders"), 2)
    u_probs = frequencies.groupBy("detail").agg(
        F.sum("holders").alias("everyone"), chance_agreement.alias("chance")
    )
    return m_probs.join(u_probs, "detail")


def _estimate_unmerged_duplicates(profiles: DataFrame) -> float:
    """Estimate unmerged duplicates as the high-confidence match count divided by that rule's recall on past merges."""
    triples = enumerate(combinations(IDENTIFYING_ATTRIBUTES, 3))
    match_keys = array(
        *(
            when(all_not_null(*triple), xxhash64(lit(i), *triple))
            for i, triple in triples
        )
    )
    keyed_profiles = profiles.select(
        "person_key", explode(array_compact(match_keys)).alias("key")
    )
    keyed_profiles = keyed_profiles.groupBy("key", "person_key").count()
    shared_keys = (
        keyed_profiles.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    groups = {
        "unmerged_obvious": skew_join(
            keyed_profiles, shared_keys, ["key"], "left_semi"
        ),
        "merged_obvious": keyed_profiles.filter(col("count") > 1),
        "merged": profiles.groupBy("person_key").count().filter(col("count") > 1),
    }
    count_cols = (
        group.agg(count_distinct("person_key")).scalar().alias(name)
        for name, group in groups.items()
    )
    counts = profiles.sparkSession.range(1).select(*count_cols).first()
    return (
        (counts.unmerged_obvious / 2 + 1)
        / (counts.merged_obvious + 1)
        * (counts.merged + 1)
    )


def _compute_match_weights(
    profiles: DataFrame, frequencies: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return each attribute's ``value`` and match weights for every ``record`` with a non-null attribute.

    Weights are match/non-match likelihood ratios for agreement (``if_shared``) and disagreement (``if_not``).
    """
    m_prob, neutral_weight = col("rate"), lit(1.0)
    weights = skew_join(frequencies, broadcast_if_small(rates), ["detail"]).select(
        "detail",
        "value",
        greatest(m_prob * col("everyone") / col("holders"), neutral_weight).alias(
            "if_shared"
        ),
        least(try_divide(1 - m_prob, 1 - col("chance")), neutral_weight).alias(
            "if_not"
        ),
    )
    values = profiles.unpivot(
        ["person_key", "patient_key"], list(PROFILE_ATTRIBUTES), "detail", "value"
    )
    weighted_value = struct("value", "if_shared", "if_not")
    return (
        skew_join(values, weights, ["detail", "value"])
        .groupBy(struct("person_key", "patient_key").alias("record"))
        .agg(
            *(
                F.max(when(col("detail") == name, weighted_value)).alias(name)
                for name in PROFILE_ATTRIBUTES
            )
        )
    )


def _generate_candidate_pairs(
    records: DataFrame, meets_threshold: Callable[[Column], Column]
) -> DataFrame:
    """Generate pairs (``one``, ``other``) whose likelihood ratio on matching attributes passes ``meets_threshold``."""
    left, right = (
        struct("record", *PROFILE_ATTRIBUTES).alias(side) for side in ("one", "other")
    )
    records = records.withColumn(
        "values", array(*(col(name)["value"] for name in PROFILE_ATTRIBUTES))
    )
    representatives = snapshot(top_n_per_key(records, ["values"], ["record"]))
    exact_pairs = skew_join(
        records.select("values", left),
        representatives.select("values", right),
        ["values"],
    )

    blocks = snapshot(
        representatives.select(
            explode(_build_blocking_keys(meets_threshold)).alias("block"), left
        )
    )
    # A hash collision only adds a false candidate, which is filtered out when its attributes are scored.
    block_pairs = product_join([blocks, blocks.toDF("block", "other")], ["block"])
    return exact_pairs.drop("values").union(
        block_pairs.filter(col("one.record") < col("other.record")).drop("block")
    )


def _build_blocking_keys(meets_threshold: Callable[[Column], Column]) -> Column:
    """Hash each minimal subset of a record's attributes whose agreement would meet the match threshold.

    Subsets are encoded as bitmasks with one bit per attribute.
    """

    def is_sufficient_subset(mask: Column) -> Column:
        weights = (
            when(mask.bitwiseAND(1 << bit) > 0, col(name)["if_shared"]).otherwise(1.0)
            for bit, name in enumerate(PROFILE_ATTRIBUTES)
        )
        return (mask > 0) & meets_threshold(math.prod(weights))

    def is_minimal_subset(mask: Column) -> Column:
        submasks = (
            mask.bitwiseAND(~(1 << bit)) for bit in range(len(PROFILE_ATTRIBUTES))
        )
        return is_sufficient_subset(mask) & all_of(
            (submask == mask) | ~is_sufficient_subset(submask) for submask in submasks
        )

    def hash_subset(mask: Column) -> Column:
        return xxhash64(mask, F.filter("values", lambda _, bit: getbit(mask, bit) == 1))

    return transform(
        F.filter(
            sequence(lit(1), lit(2 ** len(PROFILE_ATTRIBUTES) - 1)), is_minimal_subset
        ),
        hash_subset,
    )
