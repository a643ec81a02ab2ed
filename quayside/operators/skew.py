"""Mitigate join skew by salting hot keys to distribute their rows across tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.sizes import is_broadcastable

SALT_COLUMN = "_salt"

# Keys with more rows than this threshold are split across multiple tasks.
HOT_KEY_ROWS_SETTING = "spark.quayside.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Expected number of sampled rows for a key at the threshold. Determines the sampling fraction.
HOT_KEY_SAMPLE_COUNT = 100

# Maximum number of hot keys. Any other key holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1000

# Salt buckets are hash-partitioned, so a few per shuffle partition are needed to balance the load. More do not help.
SALTS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """Key values that are too frequent for a single task, with the number of salt buckets for each."""

    key: str
    slices: Mapping[object, int]

    @classmethod
    def find(cls, df: DataFrame, key: str) -> HotKeys | None:
        """Detect hot keys, including null, by sampling the key column in one scan. Small inputs are not scanned.

        The estimate only affects how work is distributed. Every row is joined whether or not its key is detected.
        """
        if is_broadcastable(df):
            return None
        conf = df.sparkSession.conf
        rows_per_bucket = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        fraction = min(1.0, HOT_KEY_SAMPLE_COUNT / rows_per_bucket)
        num_buckets = F.ceil(F.count("*") / (fraction * rows_per_bucket)).alias(
            "_slices"
        )
        estimates = (
            df.select(key).sample(fraction, seed=0).groupBy(key).agg(num_buckets)
        )
        buckets_by_key = dict(
            estimates.filter("_slices > 1")
            .orderBy(F.desc("_slices"))
            .take(MAX_HOT_KEYS)
        )
        if not buckets_by_key:
            return None
        bucket_budget = SALTS_PER_PARTITION * int(
            conf.get("spark.sql.shuffle.partitions")
        )
        scale = min(1.0, bucket_budget / sum(buckets_by_key.values()))
        return cls(
            key,
            {
                value: math.ceil(count * scale)
                for value, count in buckets_by_key.items()
            },
        )

    def __bool__(self) -> bool:
        return bool(self.slices)

    @property
    def is_hot(self) -> Column:
        """Whether a row's key is hot and not null."""
        return F.coalesce(F.col(self.key).isin(list(self._matchable)), F.lit(False))

    def spread(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its buckets. Other rows get salt 0.

        The salt is a hash of the row and its input partition ID. This splits exact duplicates from different
        partitions and keeps the salt deterministic across task retries, regardless of row order.
        """
        num_buckets = F.when(F.isnull(self.key), self.slices.get(None, 1)).otherwise(
            self._slices_of_row()
        )
        salt = F.pmod(F.hash(F.spark_partition_id(), "*"), num_buckets)
        return df.withColumn(
            SALT_COLUMN, F.when(self.is_hot | F.isnull(self.key), salt).otherwise(0)
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key, for the other side of the join."""
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._slices_of_row() - 1))
        )

    @property
    def _matchable(self) -> dict[object, int]:
        return {
            value: count for value, count in self.slices.items() if value is not None
        }

    def _slices_of_row(self) -> Column:
        if not self._matchable:
            return F.lit(1)
        buckets_by_key = F.map_from_arrays(
            F.lit(list(self._matchable)), F.lit(list(self._matchable.values()))
        )
        return F.when(self.is_hot, buckets_by_key[F.col(self.key)]).otherwise(1)


def join_once_per_distinct_row(
    parents: DataFrame, key: str, join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``join_fn(parents)`` efficiently for heavily duplicated parents. ``join_fn`` must preserve all columns.

    If ``key`` is skewed, identical rows are counted and joined once, then re-expanded in parallel to the same result.
    """
    if not HotKeys.find(parents, key):
        return join_fn(parents)
    conf = parents.sparkSession.conf
    chunk_size = int(conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    joined = join_fn(
        parents.groupBy(parents.columns).agg(F.count("*").alias("_copies"))
    )
    chunks = joined.selectExpr(
        "*", f"explode(sequence(1L, _copies, {chunk_size}L)) AS _first"
    )
    repartitioned = chunks.repartition(
        int(conf.get("spark.sql.shuffle.partitions")), *chunks.columns
    )
    expanded = repartitioned.selectExpr(
        "*",
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, _copies))) AS _copy",
    )
    return expanded.drop("_copies", "_first", "_copy")
