"""Incremental SHA-256 hashing of multi-part texts that may not fit in memory."""

from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def digest_parts(
    parts: DataFrame, key_col: str, order_col: str, text_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, replacing each of ``text_cols`` with the hex digest of its concatenated parts.

    The remaining columns must be bigint counts and are summed. A digest cannot be computed in parallel,
    so each key's parts are sorted on disk and streamed through a single task that keeps only the hash state.
    Null keys form their own group, null parts are treated as empty, and empty input returns no rows.
    """
    schema = parts.drop(order_col).schema
    arrow_schema = to_arrow_schema(schema)
    count_cols = [name for name in schema.names if name not in (key_col, *text_cols)]

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        for key, group in groupby(rows, itemgetter(key_col)):
            hashers, totals = {name: sha256() for name in text_cols}, Counter()
            for part in group:
                totals.update({name: part[name] or 0 for name in count_cols})
                for name, hasher in hashers.items():
                    hasher.update((part[name] or "").encode())
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{key_col: key, **totals, **digests}], arrow_schema
            )

    return (
        parts.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .mapInArrow(hash_partition, schema)
    )
