"""Run Python functions over texts on the executors, using Arrow batches and bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clinicmart.llm.rows import text_or_empty
from clinicmart.sources.files import Folder
from clinicmart.sources.scratch import new_scratch_path

SLICE_BYTES = 2 * 1024 * 1024
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it without installing it.

    Does nothing if the library was submitted as an archive, since the executors already have it.
    """
    package_dir = Path(__file__).resolve().parents[1]
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "library"))
    zip_name = f"{package_dir.name}-{uuid4().hex}.zip"
    folder.create_bytes(zip_name, zip_buffer.getvalue())
    folder.remove_when_spark_exits()
    spark.sparkContext.addPyFile(f"{folder.uri()}/{zip_name}")
    _shipped_app_ids.add(app_id)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about ``SLICE_BYTES`` for jobs run in this context. Individual texts are never split.

    Spark's default batch holds tens of megabytes of documents, and every task keeps several off-heap copies,
    in the JVM and in its Python worker. A limit already set on the session is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None):
        yield
        return
    spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's data, and its value offsets including the end offset."""
    _, offsets, data = values.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data and offsets; the inverse of ``bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list[bytes]:
    """Convert a binary array to a list. This is ten times as fast as ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def runs(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split values into index ranges of about ``size`` in total length, overshooting by less than the last value."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch of texts into slices of about ``SLICE_BYTES``. Individual texts are never split."""
    return (
        texts[start:end]
        for start, end in runs(bytes_and_offsets(texts)[1], SLICE_BYTES)
    )


def map_slices(
    spark: SparkSession, function: Callable[[pa.Array], object], result_type: str
) -> Column:
    """Apply ``function`` to slices of ``text_bytes`` in an Arrow UDF. It must return one value per text."""
    ship_library(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [pa.array(function(chunk), arrow_type) for chunk in slices(texts)]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(process_batch, spark_type)(text_bytes())


def map_texts(
    spark: SparkSession, function: Callable[[bytes], object], result_type: str
) -> Column:
    """Apply ``function`` to each text individually, using ``map_slices``."""
    return map_slices(
        spark, lambda texts: list(map(function, as_list(texts))), result_type
    )
