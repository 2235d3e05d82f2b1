"""Jobs that run the operators on full corpus tables, each called as ``job(spark, source, **parameters)``.

A corpus has the tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url), ``conversations`` (conv_id, turn, role, text) and ``embeddings``
(vec_id, embedding). The reports at the end of the module take DataFrames, to support inputs from other sources.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    count,
    crc32,
    format_string,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    unhex,
)

from clinicmart.llm.chat import (
    SEGMENT_CHARS,
    SEGMENT_TURNS,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from clinicmart.llm.clustering import cluster_vectors
from clinicmart.llm.collocations import mine_collocations
from clinicmart.llm.decontamination import OverlapRule, flag_contaminated
from clinicmart.llm.digests import digest_parts
from clinicmart.llm.license_templates import NAME
from clinicmart.llm.licenses import scan_licenses
from clinicmart.llm.line_quality import score_lines, train_line_model
from clinicmart.llm.mixing import mix_sources
from clinicmart.llm.pretokens import TokenizerPath
from clinicmart.llm.quality import assess_quality
from clinicmart.llm.sharding import assign_shards
from clinicmart.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, near_duplicate_groups
from clinicmart.llm.token_counts import count_tokens
from clinicmart.llm.token_files import read_token_files, write_token_files
from clinicmart.llm.url_filter import classify_urls, train_url_model
from clinicmart.llm.workers import text_bytes
from clinicmart.operators.joins import skew_join
from clinicmart.sources.sizing import materialise_for_join
from clinicmart.sources.store import Output, Store
from clinicmart.sources.warehouse import Source, Warehouse

RECORD_OVERHEAD_BYTES = 16


def read_corpus_table(
    spark: SparkSession, source: Source, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its stored columns."""
    return Warehouse(spark, source).as_stored(name)


def document_shards(
    spark: SparkSession, source: Source, *, shards: int = 40
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts in the same shard.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard may reassign any document.
    """
    records = read_corpus_table(spark, source).select(
        "doc_id",
        (length(text_bytes()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        unhex(sha2(text_bytes(), 256)).alias("digest"),
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assigned = assign_shards(records, shards, size="size", group="digest")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def token_id_export(
    spark: SparkSession,
    source: Source,
    *,
    output: Output = None,
    tokenizer: TokenizerPath = None,
    sort: bool = True
) -> DataFrame:
    """Write token files to a new directory under ``tokens``, then read them back to checksum each document."""
    output_dir = Store(spark, output).next_path("tokens")
    write_token_files(
        read_corpus_table(spark, source), output_dir, tokenizer=tokenizer, sort=sort
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mixture(
    spark: SparkSession,
    source: Source,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0
) -> DataFrame:
    """Sample shuffled training data. By default, each source is weighted by the square root of its size."""
    return mix_sources(
        read_corpus_table(spark, source),
        temperature=temperature,
        epochs=epochs,
        seed=seed,
    )


def near_duplicates(
    spark: SparkSession,
    source: Source,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, source),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(
    spark: SparkSession, source: Source, *, max_false_rejection: float = 0.05
) -> DataFrame:
    """Report whether each document passes the quality rules, along with the underlying counts."""
    docs = read_corpus_table(spark, source)
    labels = read_corpus_table(spark, source, "labels")
    verdicts = assess_quality(
        docs, labels, max_false_rejection=max_false_rejection
    ).verdicts()
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return verdicts.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        _join_sorted_distinct("failed_rules").alias("failed_rules")
    )


def token_counts(
    spark: SparkSession,
    source: Source,
    *,
    tokenizer: TokenizerPath = None,
    context_tokens: int = 1024
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    return count_tokens(read_corpus_table(spark, source), tokenizer=tokenizer).select(
        "doc_id",
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > context_tokens).alias("over_limit"),
    )


def benchmark_contamination(
    spark: SparkSession, source: Source, *, coverage: float = 0.5
) -> DataFrame:
    """Report whether each document contains a benchmark item, with the item's id, coverage and match positions."""
    docs = read_corpus_table(spark, source)
    benchmark = read_corpus_table(spark, source, "benchmark")
    flagged = flag_contaminated(docs, benchmark, OverlapRule(coverage=coverage))
    return flagged.select("doc_id", "contaminated", "item_id", "coverage", "tiles")


def license_findings(spark: SparkSession, source: Source) -> DataFrame:
    """List the licenses detected in each document. The base columns include only matches on a license name."""
    scanned = scan_licenses(read_corpus_table(spark, source).select("doc_id", "text"))
    return scanned.withColumn(
        "names", F.filter("matches", lambda match: match["kind"] == NAME)
    ).select(
        "doc_id",
        "n_words",
        size("names").cast("bigint").alias("n_base"),
        array_min("names.first_word").alias("first_word"),
        array_max("names.first_word").alias("last_word"),
        _join_sorted_distinct("names.label").alias("base_labels"),
        _join_sorted_distinct("licenses").alias("labels"),
        col("license_share").alias("score"),
    )


def quality_scores(
    spark: SparkSession, source: Source, *, folds: int = 5, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality line by line, and predict label 1 when the score is at least ``threshold``.

    One in ``folds`` documents, selected by id checksum, is marked ``held_out``. Their labels are excluded from
    training so they can be used to evaluate the model.
    """
    docs = read_corpus_table(spark, source)
    held_out = crc32(col("doc_id").cast("string")) % folds == 0
    model = train_line_model(
        docs, read_corpus_table(spark, source, "labels").filter(~held_out)
    )
    return score_lines(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "n_lines",
        size("bad_lines").cast("bigint").alias("n_bad_lines"),
    )


def phrase_collocations(
    spark: SparkSession, source: Source, *, min_count: int = 100, top: int = 2000
) -> DataFrame:
    """Rank each language's frequent phrases of two to five words by association score."""
    return mine_collocations(
        read_corpus_table(spark, source), min_count=min_count, top=top
    )


def embedding_clusters(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1
) -> DataFrame:
    """Return each vector's k-means cluster and distance, with cluster and total inertia and a centroid digest."""
    vectors = read_corpus_table(spark, source, "embeddings").select(
        "vec_id", "embedding"
    )
    result = cluster_vectors(
        vectors, dimensions, clusters=clusters, rounds=rounds, seed=seed
    )
    summary = result.clusters.select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        result.clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    members = result.members.join(broadcast(summary), "cluster")
    return members.select("vec_id", "cluster", "distance", *summary.columns[1:])


def url_verdicts(
    pages: DataFrame, labelled_urls: DataFrame, rules: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page using the rules, falling back to a model trained on ``url`` and ``blocked``."""
    classified = classify_urls(
        pages.select("page_id", "url"), train_url_model(labelled_urls), rules
    )
    return classified.drop("url")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return digests for auditing a copy of the training text.

    Single-segment conversations are hashed in the task that formats them. The segments of longer conversations are
    parsed in parallel and hashed sequentially, so no task holds one entirely in memory. Edge cases are handled as
    in ``format_conversations``.
    """
    turns, digest_cols = turns.select("conv_id", "turn", "role", "text"), [
        "turns_sha256",
        "loss_sha256",
    ]
    is_long = (count("*") > SEGMENT_TURNS) | (
        F.sum(octet_length("text")) >= SEGMENT_CHARS
    )
    long_conv_ids = materialise_for_join(
        turns.groupBy("conv_id")
        .agg(is_long.alias("is_long"))
        .filter("is_long")
        .select("conv_id")
    )

    def build_segments(how: str) -> DataFrame:
        return _parse_segments(
            format_conversations(
                skew_join(turns, long_conv_ids, ["conv_id"], how, null_safe=True)
            ),
            *digest_cols
        )

    short_conv_digests = (
        build_segments("left_anti")
        .drop("segment")
        .withColumns({name: sha2(name, 256) for name in digest_cols})
    )
    if long_conv_ids.isEmpty():
        return short_conv_digests
    return short_conv_digests.unionByName(
        digest_parts(build_segments("left_semi"), "conv_id", "segment", digest_cols)
    )


def _parse_segments(
    formatted: DataFrame, turns_text_col: str, loss_text_col: str
) -> DataFrame:
    """Return each segment's counts, serialised turns (``turns_text_col``) and loss span text (``loss_text_col``)."""
    turns = parse_turns("text", "open_role")
    loss_text = extract_loss_text("text", "loss_spans")
    parsed = formatted.withColumns({"turns": turns, loss_text_col: loss_text})
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        "segment",
        size("turns").cast("bigint").alias("n_turns"),
        array_join(lines, "").alias(turns_text_col),
        length(loss_text_col).cast("bigint").alias("loss_chars"),
        loss_text_col,
        length("text").cast("bigint").alias("formatted_chars"),
        col("n_messages").cast("bigint"),
    )


def _join_sorted_distinct(array_col: str) -> Column:
    return array_join(sort_array(array_distinct(array_col)), ",")
