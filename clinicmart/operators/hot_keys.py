"""Detecting hot keys: key values with too many rows for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    max_by,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from clinicmart.sources.sizing import (
    broadcast_if_small,
    estimate_size_bytes,
    snapshot_with_size,
)

HOT_KEY_SETTING = "spark.clinicmart.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 100_000

_SMALL_ROW_BYTES = 8


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows that a single key may send to one task."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_THRESHOLD)))


def compute_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a salt in ``[0, num_salts)`` for each row of a hot key. Some salt values may get no rows.

    The source partition id is hashed with the row so that duplicate rows are spread out too. This is safe under
    task retries: a partition's contents stay the same, even though its row order may not.
    """
    return pmod(xxhash64(spark_partition_id(), *df.columns), num_salts)


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns, with the number of tasks each needs in ``_slices``.

    ``table`` is None if there are no hot keys. ``hottest`` is the most frequent value if the key is a single
    integer column. Hot keys affect only how work is distributed, never the results.
    """

    keys: Sequence[str]
    table: DataFrame | None
    hottest: int | None = None

    @classmethod
    def find(
        cls, keys: Sequence[str], *inputs: DataFrame, limit: int | None = None
    ) -> "HotKeys":
        """Find hot keys in the union of the inputs. Triggers a Spark job unless the inputs are too small to matter.

        A key is hot if it has more than ``limit`` rows, which defaults to ``get_hot_key_threshold``.
        """
        return cls.find_in_any(
            keys,
            reduce(DataFrame.union, (df.select(*keys) for df in inputs)),
            limit=limit,
        )

    @classmethod
    def find_in_any(
        cls, keys: Sequence[str], *inputs: DataFrame, limit: int | None = None
    ) -> "HotKeys":
        """Find keys that are hot in any single input. An input bucketed by the keys is counted without a shuffle."""
        limit, key_dfs = limit or get_hot_key_threshold(inputs[0].sparkSession), [
            df.select(*keys) for df in inputs
        ]
        salt_counts = [
            key_df.groupBy(*keys)
            .agg(ceil(count("*") / limit).alias("_slices"))
            .filter(col("_slices") > 1)
            for key_df in key_dfs
            if estimate_size_bytes(key_df) > limit * _SMALL_ROW_BYTES
        ]
        if not salt_counts:
            return cls(keys, None)
        merged = (
            reduce(DataFrame.union, salt_counts)
            .groupBy(*keys)
            .agg(F.max("_slices").alias("_slices"))
        )
        is_integer_key = len(keys) == 1 and isinstance(
            merged.schema[0].dataType, IntegralType
        )
        hot_snapshot = snapshot_with_size(
            merged,
            **({"hottest": max_by(keys[0], "_slices")} if is_integer_key else {}),
        )
        if hot_snapshot.totals["rows"]:
            return cls(
                keys,
                broadcast_if_small(hot_snapshot),
                hot_snapshot.totals.get("hottest"),
            )
        hot_snapshot.release()
        return cls(keys, None)
