"""Write a corpus as binary files of token ids, and read it back.

A corpus is a folder with ``.s8b`` files (see ``token_format``) under ``ids`` and a Parquet table ``manifest``
that lists each file with its global token offset. Every task attempt writes to unique file names and Spark
commits the manifest last, so orphaned files from a lost executor are never read. The folder must be on a
file system that PyArrow can access: a shared mount, HDFS, S3, GCS or Azure.
"""

import re
from collections.abc import Iterator
from itertools import chain, count, groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    xxhash64,
)

from clinicmart.llm.pretokens import (
    ID_BYTES,
    PieceEncoder,
    TokenizerPath,
    broadcast_tokenizer,
    worker_encoder,
)
from clinicmart.llm.token_format import TokenFile, TokenFileWriter
from clinicmart.llm.workers import (
    SLICE_BYTES,
    binary_array,
    bytes_and_offsets,
    runs,
    ship_library,
    small_batches,
    text_bytes,
)
from clinicmart.sources.files import Folder

_MANIFEST_SCHEMA = "origin string, task bigint, number bigint, file string, n_documents bigint, n_tokens bigint"
_IDS_PER_READ = 500_000

_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    *,
    tokenizer: TokenizerPath = None,
    end_id: int = 0,
    sort: bool = True,
    file_tokens: int = 2**27,
) -> None:
    """Encode each ``text`` in full, append ``end_id``, and write the ids with their ``doc_id`` to a new corpus.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by text hash. With ``sort=False``
    input order is preserved, as pre-shuffled training data requires, and no Spark shuffle occurs. Rows read
    directly from files keep their stored order, regardless of how Spark assigns the files to tasks.
    A task rolls over to a new file after about ``file_tokens`` ids. A null or empty text produces only the end id,
    duplicate rows are each written, and empty input produces a corpus with no token files.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer)
    uri = _ids_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_bc.value)
        file_numbers = count()
        for origin, origin_batches in groupby(
            _of_one_origin(batches), lambda batch: batch["origin"][0].as_py()
        ):
            encoded_batches = _encode(
                origin_batches, encoder, end_id, min(file_tokens, SLICE_BYTES)
            )
            for first_batch in encoded_batches:
                sort_key = {
                    "origin": origin,
                    "task": TaskContext.get().partitionId(),
                    "number": next(file_numbers),
                }
                file_name = (
                    f"{sort_key['task']:06d}-{sort_key['number']:04d}-{uuid4().hex}.s8b"
                )
                file_stats = _write_file(
                    uri, file_name, chain([first_batch], encoded_batches), file_tokens
                )
                yield pa.RecordBatch.from_pylist([sort_key | file_stats])

    texts = docs.select(col("doc_id").cast("bigint"), text_bytes().alias("text"))
    texts = texts.withColumn("origin", lit("") if sort else _origin(texts))
    if sort:
        order = ["doc_id", "digest"]
        texts = (
            texts.withColumn("digest", xxhash64("text"))
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
        )
    ship_library(spark)
    cumulative_window = Window.orderBy("origin", "task", "number").rowsBetween(
        Window.unboundedPreceding, 0
    )
    start = F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    manifest = texts.mapInArrow(write_partition, _MANIFEST_SCHEMA).select(
        "file", start.alias("start"), "n_documents", "n_tokens"
    )
    with small_batches(spark):
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers, and includes the end id.
    """
    uri = _ids_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from _read_file(uri, entry["file"], entry["start"])

    ship_library(spark)
    manifest = spark.read.parquet(f"{folder}/manifest")
    one_file_per_task = manifest.repartition(max(manifest.count(), 1))
    return one_file_per_task.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _ids_uri(spark: SparkSession, folder: str) -> str:
    """Return a PyArrow-compatible URI for the folder of ``.s8b`` files."""
    return re.sub("^s3[an]:", "s3:", Folder(spark, f"{folder}/ids").uri())


def _origin(rows: DataFrame) -> Column:
    """Build a sort key from each row's input file and split offset; empty unless read directly from files."""
    plan_node = rows._jdf.queryExecution().optimizedPlan()
    while plan_node.nodeName() in ("Project", "Filter"):
        plan_node = plan_node.child()
    if plan_node.nodeName() != "LogicalRelation":
        return lit("")
    # Spark's part-file numbers can grow beyond five digits, so sort by name length first.
    file_name = input_file_name()
    return format_string(
        "%05d %s %020d", length(file_name), file_name, input_file_block_start()
    )


def _of_one_origin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["origin"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in zip([0, *run_ends], run_ends))


def _encode(
    batches: Iterator[pa.RecordBatch], encoder: PieceEncoder, end_id: int, size: int
) -> Iterator[_EncodedBatch]:
    """Encode texts in chunks of about ``size`` bytes, yielding the arguments for ``TokenFileWriter.add``."""
    for batch in batches:
        for start, end in runs(bytes_and_offsets(batch["text"])[1], size):
            ids, offsets = encoder.encode_texts(batch["text"][start:end])
            yield batch["doc_id"][start:end], np.diff(offsets) + 1, np.insert(
                ids, offsets[1:], end_id
            )


def _write_file(
    uri: str, file_name: str, encoded_batches: Iterator[_EncodedBatch], file_tokens: int
) -> dict:
    """Write batches until the file reaches ``file_tokens`` or the input ends, and return its name and counts."""
    fs, path = FileSystem.from_uri(uri)
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{file_name}") as stream:
        writer = TokenFileWriter(stream)
        for batch in encoded_batches:
            writer.add(*batch)
            if writer.n_tokens >= file_tokens:
                break
        writer.finish()
    return {
        "file": file_name,
        "n_documents": writer.n_documents,
        "n_tokens": writer.n_tokens,
    }


def _read_file(uri: str, file_name: str, base_offset: int) -> Iterator[pa.RecordBatch]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{path}/{file_name}") as stream:
        file = TokenFile(stream)
        for start, end in runs(file.starts, _IDS_PER_READ):
            offsets = file.starts[start : end + 1]
            ids = binary_array(
                file.ids(offsets[0], offsets[-1]), (offsets - offsets[0]) * ID_BYTES
            )
            columns = [
                file.doc_ids[start:end],
                offsets[:-1] + base_offset,
                np.diff(offsets),
                ids.cast(pa.binary()),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
