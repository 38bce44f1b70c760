"""Skew-resistant many-to-one joins, for data where one key holds a large share of the rows."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quitanda.functions import null_to_false
from quitanda.session import get_conf_bytes, get_shuffle_partitions

JoinType = Literal["inner", "left", "right"]

# Config key and default for the minimum row count at which a key is salted.
HOT_KEY_ROWS = "spark.quitanda.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 10_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLE_HITS = 50
# Splits are hash-partitioned, so several per partition are needed to balance the load.
_MAX_SPLITS_PER_PARTITION = 4
_TILE_ROWS = 256

# Hot key values for each live DataFrame, cached by join key and settings.
_hot_values_cache: WeakKeyDictionary[DataFrame, dict[tuple, tuple]] = (
    WeakKeyDictionary()
)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within Spark's broadcast threshold.

    Only valid for plans that do not fan out their input. Spark's own estimate multiplies the
    sizes of joined tables, so it rejects even a join of two tiny ones.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return size_bytes <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def _get_max_splits(df: DataFrame) -> int:
    return _MAX_SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _sample_hot_values(
    facts: DataFrame, key: str, min_rows: int, max_keys: int
) -> tuple:
    fraction = min(_SAMPLE_HITS / min_rows, 1.0)
    sample = facts.select(key).sample(fraction, seed=0)
    counts = sample.rollup(key).agg(
        F.count("*").alias("hits"), F.grouping(key).alias("is_all")
    )
    candidates = counts.where(F.col("hits") >= min_rows * fraction)
    # At most max_keys keys can each fill half a partition, so this limit misses none of them.
    top_rows = candidates.orderBy(F.desc("is_all"), F.desc("hits")).take(1 + max_keys)
    return tuple(
        row[key] for row in top_rows[1:] if row.hits * max_keys >= top_rows[0].hits
    )


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of a join key, whose rows are spread across ``splits`` salt buckets."""

    key: str
    values: tuple = ()
    splits: int = 1

    @classmethod
    def find(cls, facts: DataFrame, key: str) -> HotKeys:
        """Find keys that reach the row threshold and would fill at least half a partition.

        Detection uses a sample, which affects only the partitioning, never the join result.
        Results are cached, so each DataFrame is sampled once per key across all joins.
        """
        if is_broadcastable(facts):
            return cls(key)
        spark = facts.sparkSession
        min_rows = int(spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))
        cache_key = key, min_rows, 2 * get_shuffle_partitions(spark)
        cache = _hot_values_cache.setdefault(facts, {})
        if cache_key not in cache:
            cache[cache_key] = _sample_hot_values(facts, *cache_key)
        values = cache[cache_key]
        return cls(key, values, _get_max_splits(facts) if values else 1)

    @property
    def join_columns(self) -> list[str]:
        """The join keys for ``salted`` facts and a ``copied`` dimension."""
        return [self.key, "_salt"] if self.splits > 1 else [self.key]

    def salted(self, facts: DataFrame) -> DataFrame:
        """Add a salt column that distributes rows with hot or null keys across the splits.

        The salt is derived from the input partition ID. It separates identical rows and, unlike a
        random number, is stable across task retries.
        """
        if self.splits == 1:
            return facts
        needs_salt = self._is_hot() | F.isnull(self.key)
        salt = F.when(needs_salt, F.spark_partition_id() % self.splits).otherwise(0)
        return facts.withColumn("_salt", salt)

    def copied(self, dimension: DataFrame) -> DataFrame:
        """Replicate each hot key's dimension row once per salt value."""
        if self.splits == 1:
            return dimension
        salts = F.sequence(
            F.lit(0), F.when(self._is_hot(), self.splits - 1).otherwise(0)
        )
        return dimension.withColumn("_salt", F.explode(salts))

    def join(
        self, facts: DataFrame, dimension: DataFrame, how: JoinType = "inner"
    ) -> DataFrame:
        """Join on the key, salting any hot values. The dimension must have one row per key."""
        if self.splits == 1:
            return facts.join(dimension, self.key, how)
        facts = self.salted(facts).withColumn("_is_fact", F.lit(True))
        joined = facts.join(self.copied(dimension), self.join_columns, how)
        if how == "right":
            # A hot key always has fact rows, so its unmatched replicas are artifacts of salting.
            joined = joined.where(F.col("_is_fact").isNotNull() | ~self._is_hot())
        return joined.drop("_salt", "_is_fact")

    def _is_hot(self) -> Column:
        return null_to_false(
            F.col(self.key).isin([v for v in self.values if v is not None])
        )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: JoinType = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return ``facts.join(dimension, key, how)`` for a dimension with one row per key.

    A small dimension is broadcast where possible. Otherwise, one lightweight job samples the facts
    for hot keys, which are then salted. If the facts are expensive to compute, pass a materialized
    table with the same keys as ``keys_from`` to sample instead. Filter the facts before calling.
    """
    if how != "right" and is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    hot_keys = HotKeys.find(facts if keys_from is None else keys_from, key)
    return hot_keys.join(facts, dimension, how)


def tiled_join(left: DataFrame, right: DataFrame, key: str, size: str) -> DataFrame:
    """Perform a many-to-many inner join, distributing each large key's output across tasks.

    Both sides must have the ``size`` column, the approximate right-side row count per key. Right
    rows are hashed into tiles, and each left row is replicated to every tile of its key.
    """
    num_tiles = F.least(F.ceil(F.col(size) / _TILE_ROWS), F.lit(_get_max_splits(left)))
    replicated = left.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted = right.withColumn(
        "_tile", F.pmod(F.xxhash64(*right.columns), num_tiles)
    ).drop(size)
    # Repartition explicitly: Spark sizes tasks by their input, a poor predictor of output size.
    keys = [key, "_tile"]
    num_tasks = get_shuffle_partitions(left.sparkSession)
    replicated = replicated.repartition(num_tasks, *keys)
    salted = salted.repartition(num_tasks, *keys)
    return replicated.join(salted, keys).drop("_tile")
