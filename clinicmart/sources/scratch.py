"""Scratch space in the cluster's shared storage.

Intermediate results are materialised there as snapshots. A snapshot is deleted when its innermost enclosing
``snapshot_scope`` exits or, if there is none, when the Spark application ends. No other files are deleted.
"""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clinicmart.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_snapshots: ContextVar[list["Snapshot"] | None] = ContextVar(
    "snapshots in scope", default=None
)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="clinicmart-", ignore_cleanup_errors=True)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``.

    A checkpoint directory is required except in local mode, which falls back to a temporary directory that is
    deleted on process exit.
    """
    return f"{_shared_folder(spark)}/clinicmart/{prefix}-{uuid4().hex}"


@dataclass(frozen=True, eq=False)
class Snapshot:
    """A DataFrame materialised in shared storage, with the metrics observed during the write in ``totals``."""

    rows: DataFrame
    totals: Mapping[str, Any]
    _folder: Folder

    @classmethod
    def take(
        cls, df: DataFrame, partition_by: str | None = None, **metrics: Column
    ) -> "Snapshot":
        """Write ``df`` to Parquet and read it back, aggregating ``metrics`` over all rows without an extra job.

        This truncates the lineage, gives all consumers the same rows and tolerates executor loss.
        The partition column, if any, moves to the end of the schema.
        """
        spark = df.sparkSession
        observation = Observation()
        folder = Folder(spark, new_scratch_path(spark, "snapshot"))
        observed = (
            df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
            if metrics
            else df
        )
        observed.write.parquet(folder.path, partitionBy=partition_by)
        folder.remove_when_spark_exits()
        materialised = spark.read.schema(df.schema).parquet(folder.path)
        return cls(
            materialised, observation.get if metrics else {}, folder
        )._join_scope()

    @classmethod
    def of_steps(
        cls, build_df: Callable[[], DataFrame], **metrics: Column
    ) -> "Snapshot":
        """Snapshot the result of ``build_df`` and release any intermediate snapshots it created."""
        with snapshot_scope():
            result = cls.take(build_df(), **metrics).lasting()
        return result._join_scope()

    def lasting(self) -> "Snapshot":
        """Detach a newly created snapshot from the current scope, so no scope releases it on exit."""
        if (scope := _scoped_snapshots.get()) is not None:
            scope.remove(self)
        return self

    def release(self) -> None:
        """Delete the snapshot's files immediately. DataFrames derived from ``rows`` can no longer be evaluated."""
        self._folder.remove_now()

    def _join_scope(self) -> "Snapshot":
        if (scope := _scoped_snapshots.get()) is not None:
            scope.append(self)
        return self


def snapshot(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialise ``df`` as a ``Snapshot`` and return its DataFrame."""
    return Snapshot.take(df, partition_by).rows


@contextmanager
def snapshot_scope() -> Iterator[None]:
    """On exit, release the snapshots this thread created inside the block. Save results before the block exits."""
    snapshots: list[Snapshot] = []
    token = _scoped_snapshots.set(snapshots)
    try:
        yield
    finally:
        _scoped_snapshots.reset(token)
        for scoped_snapshot in snapshots:
            scoped_snapshot.release()
