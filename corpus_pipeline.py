"""Pipeline that turns raw documents into shuffled token files for training.

Quality filtering runs first, so that deduplication cannot keep a low-quality copy over a good one. Source mixing
runs after all filters, so that the target weights apply to the final training data.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing ``labels`` and
``benchmark``. All stages but the last preserve their input columns, regardless of name. Nulls, duplicate rows
and empty tables are handled as documented by each stage's operator, and no stage truncates long texts.
Texts that reach the token files are shuffled once, during mixing.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clinicmart.llm.decontamination import drop_contaminated
from clinicmart.llm.jobs import read_corpus_table, token_id_export
from clinicmart.llm.mixing import mix_sources
from clinicmart.llm.quality import assess_quality
from clinicmart.llm.rows import pack_row, unpack_row
from clinicmart.llm.simhash import drop_near_duplicates
from clinicmart.sources.scratch import Snapshot, snapshot_scope
from clinicmart.sources.store import Output


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return assess_quality(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).kept_documents()


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the document with the lowest id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size in bytes.

    A document may be sampled zero or more times; every copy keeps the original id.
    """
    return unpack_row(
        mix_sources(
            pack_row(
                docs, doc_id=docs["doc_id"], text=docs["text"], source=docs["source"]
            )
        )
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: Output = None
) -> DataFrame:
    """Write token ids in the order of the stored mixture, and return each row's position and checksum."""
    return token_id_export(spark, {"documents": docs}, output=output, sort=False)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_id_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, output: Output = None) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and write the token files under ``output``.

    Each intermediate result is written to shared storage as a Parquet snapshot. A snapshot is released once the
    stage that reads it has finished, so at most two copies of the corpus exist at a time.
    """
    docs = read_corpus_table(spark, sf_dir)
    current_snapshot = None
    *transform_stages, (_, write_stage) = STAGES
    with snapshot_scope():
        for _, stage in transform_stages:
            prev_snapshot, current_snapshot = current_snapshot, Snapshot.of_steps(
                partial(stage, spark, docs, sf_dir)
            )
            docs = current_snapshot.rows
            if prev_snapshot:
                prev_snapshot.release()
        return write_stage(spark, docs, sf_dir, output)
