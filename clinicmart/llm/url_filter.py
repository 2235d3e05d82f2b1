"""Allow or block pages by URL, applying explicit rules first and falling back to a trained classifier.

The model is a logistic regression on hashed character n-grams of the host and path, so it generalises to
unwanted sites that are not yet on any blocklist. Scoring runs in the JVM with no shuffle.
The rules table can be any size: URLs are matched to it by equi-joins on host suffix and path prefix.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from clinicmart.llm.rows import pack_row, text_or_empty, unpack_row
from clinicmart.operators.fitting import fit_without_summaries
from clinicmart.operators.joins import skew_join
from clinicmart.operators.ranking import top_n_per_key
from clinicmart.sources.sizing import (
    broadcast_if_small,
    materialise_for_join,
    snapshot_with_size,
)

NGRAM_LENGTHS = (3, 4, 5)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def train_url_model(
    labelled: DataFrame,
    *,
    max_examples: int = 50_000,
    buckets: int = 2**16,
    penalty: float = 1e-3,
) -> PipelineModel | None:
    """Fit the model on ``url`` and boolean ``blocked`` columns; return None if there are no valid rows.

    At most ``max_examples`` distinct URLs are used, sampled by hash. Rows with a null URL or label are ignored,
    URLs are deduplicated, and a URL with conflicting labels is treated as blocked.
    """
    valid_df = labelled.filter(isnotnull("url") & isnotnull("blocked"))
    if valid_df.isEmpty():
        return None
    deduplicated = valid_df.groupBy("url").agg(
        F.max("blocked").cast("double").alias("label")
    )
    examples = deduplicated.orderBy(xxhash64("url"), "url").limit(max_examples)
    stages = [
        HashingTF(
            inputCol="ngrams", outputCol="features", numFeatures=buckets, binary=True
        ),
        LogisticRegression(
            regParam=penalty,
            standardization=False,
            family="binomial",
            maxIter=40,
            tol=1e-4,
        ),
    ]
    return fit_without_summaries(
        Pipeline(stages=stages),
        examples.withColumns(_parse_host_and_path()).select("label", _ngrams()),
    )


def classify_urls(
    pages: DataFrame,
    model: PipelineModel | None,
    rules: DataFrame | None = None,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule``, the ``verdict`` and the ``score``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    Each row of ``rules`` sets a ``verdict`` (allow or block) for URLs on a lowercase ``host`` or its subdomains whose
    path starts with ``path``; rules containing nulls are ignored. The longest matching rule applies; ties go to the
    longer host, then to block. If no rule matches, a page is blocked when its score, the model's probability, exceeds
    ``threshold``. Without a model every score is 0. Rows are classified independently and without truncation, so
    duplicates are kept and empty input gives empty output. Existing columns with these five names are replaced.
    """
    parsed = pack_row(pages, **_parse_host_and_path())
    if model is None:
        scored = parsed.withColumn("score", lit(0.0))
    else:
        scored = model.transform(parsed.select("*", _ngrams())).withColumn(
            "score", vector_to_array("probability")[1]
        )
    model_verdict = when(col("score") > threshold, "block").otherwise("allow")
    if rules is None:
        with_rules = scored.withColumns(
            dict.fromkeys(("rule", "verdict"), lit(None).cast("string"))
        )
    else:
        with_rules = skew_join(
            scored,
            materialise_for_join(_match_rules(parsed.drop("row"), rules)),
            ["host", "path"],
            "left",
        )
    classified = with_rules.withColumn("verdict", coalesce("verdict", model_verdict))
    return unpack_row(classified, "host", "path", "rule", "verdict", "score")


def _parse_host_and_path() -> dict[str, Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return {"host": translate(host, _UPPERCASE, _UPPERCASE.lower()), "path": path}


def _ngrams() -> Column:
    """Extract character n-grams from the host and path, prefixed so that the two get separate weights."""

    def extract_ngrams(col_name: str) -> Column:
        padded = concat(lit("^"), lower(col_name), lit("$"))
        ngrams = (
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"), 1)
            for length in NGRAM_LENGTHS
        )
        return transform(concat(*ngrams), lambda ngram: concat(lit(col_name[0]), ngram))

    return concat(extract_ngrams("host"), extract_ngrams("path")).alias("ngrams")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and ``verdict`` for each distinct ``host`` and ``path`` with a match."""
    rules_snapshot = snapshot_with_size(
        rules.select("host", "path", "verdict")
        .dropna()
        .toDF("suffix", "prefix", "verdict")
        .distinct(),
        most_labels=F.max(_label_count("suffix")),
        unknown=F.max(when(~col("verdict").isin("allow", "block"), col("verdict"))),
    )
    if rules_snapshot.totals["unknown"] is not None:
        raise ValueError(
            f"A rule must allow or block, not {rules_snapshot.totals['unknown']!r}"
        )
    lengths = materialise_for_join(
        rules_snapshot.rows.groupBy("suffix").agg(
            collect_set(F.length("prefix")).alias("lengths")
        )
    )

    label_counts = sequence(
        lit(1),
        least(_label_count("host"), lit(rules_snapshot.totals["most_labels"] or 1)),
    )
    suffixes = transform(
        label_counts,
        lambda count: call_function("substring_index", "host", lit("."), -count),
    )
    prefixes = array_distinct(
        transform("lengths", lambda length: substr("path", lit(1), length))
    )
    host_matches = skew_join(
        urls.withColumn("suffix", explode(suffixes)), lengths, ["suffix"]
    )
    candidates = host_matches.withColumn("prefix", explode(prefixes))
    matches = skew_join(
        candidates, broadcast_if_small(rules_snapshot), ["suffix", "prefix"]
    )
    matches = matches.withColumn("rule", concat("suffix", "prefix"))
    precedence = [F.length("rule").desc(), F.length("suffix").desc(), desc("verdict")]
    return top_n_per_key(matches, ["host", "path"], precedence).select(
        "host", "path", "rule", "verdict"
    )


def _label_count(host_col: str) -> Column:
    return size(split(host_col, r"\."))
