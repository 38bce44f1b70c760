"""Exact top-k search by integer inner product, over an impact-ordered index.

The index is sharded by id. Within a shard, each dimension has one posting list for its positive
values and one for its negative values. Each list is split into segments of equal quantised impact
(the magnitude of the value, rounded up).

Queries are evaluated score-at-a-time (Anh and Moffat, "Pruned query evaluation using pre-computed
impacts", 2006): segments are processed in descending order of impact times query weight,
accumulating an upper bound on each score. Evaluation terminates early only when all remaining
segments combined could not raise an unseen vector to the k-th best exact score. Candidates whose
upper bound still reaches that score are then rescored exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quitanda.llm.arrays import (
    matrix_to_list_array,
    lengths_to_offsets,
    to_padded_matrix,
    concat_ranges,
)
from quitanda.llm.tasks import ship_library
from quitanda.session import get_shuffle_partitions
from quitanda.sources.parquet import materialize

_IMPACT_LEVELS = 64
# A query's postings are split into this many batches, with an early termination check after each.
_WAVES = 8
# Terminate early only if at most this fraction of the shard needs rescoring.
_RESCORE_FRACTION = 0.25

_SHARD_SCHEMA = (
    "shard long, ids array<long>, vectors array<long>, postings array<int>,"
    " dimensions array<int>, lows array<long>, highs array<long>, lengths array<int>"
)


def quantise(vector: Column | str, scale: float) -> Column:
    """Apply ``floor(scale * x)`` to each component; return null if any is null or not finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class ImpactIndex:
    """An index of integer vectors: ``table`` has one row for each of up to ``shards`` shards.

    For both indexed vectors and queries, rows with a null id, vector or component are dropped.
    Rows are deduplicated by id, keeping the smallest vector. Shorter vectors, including empty
    ones, are zero-padded. Other columns are ignored.
    """

    table: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        shard_numbers: int = 2**19,
    ) -> ImpactIndex:
        """Build and materialize the index, with about ``shard_numbers`` components per shard."""
        ship_library(vectors_df.sparkSession)
        sharded_df, num_shards = _partition_vectors(
            vectors_df, id_column, vector_column, "shard", shard_numbers
        )
        index_df = (
            sharded_df.repartition(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(_build_shard_index, _SHARD_SCHEMA)
        )
        return cls(materialize(index_df, "impact-index"), num_shards)

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own_id: bool = True,
        block_numbers: int = 2**18,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

        Ties are broken by ascending id. A query returns fewer rows only if there are fewer vectors,
        and none if the index is empty. Queries run against each shard in blocks of about
        ``block_numbers`` components. The search fails if a score could overflow 64 bits.
        """
        if k < 1:
            raise ValueError(f"Cannot search for the best {k}")
        query_blocks_df, num_blocks = _partition_vectors(
            queries_df, id_column, vector_column, "block", block_numbers
        )

        def explode_range(count: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

        def search_shard(shard_row: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(shard_row, query_block, k, skip_own_id)

        # Set the partition count explicitly: Spark sizes tasks by input, which understates their cost.
        num_partitions = min(
            get_shuffle_partitions(queries_df.sparkSession),
            4 * self.shards * num_blocks,
        )
        grouped_shards, grouped_queries = (
            df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
            for df in (
                self.table.withColumn("block", explode_range(num_blocks)),
                query_blocks_df.withColumn("shard", explode_range(self.shards)),
            )
        )
        schema = "query_id long, vec_id long, score long"
        candidates_df = grouped_shards.cogroup(grouped_queries).applyInArrow(
            search_shard, schema
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked_df = candidates_df.withColumn("rank", F.row_number().over(rank_window))
        return ranked_df.where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def _partition_vectors(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    partition_column: str,
    components_per_partition: int,
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated (``id``, ``vector``, partition) rows and the partition count."""
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<long>").alias("vector"),
    )
    num_vectors, max_dimensions = vectors_df.agg(
        F.count("vector"), F.max(F.array_size("vector"))
    ).first()
    num_partitions = max(
        math.ceil(num_vectors * (max_dimensions or 1) / components_per_partition), 1
    )
    valid_df = vectors_df.dropna().where(F.forall("vector", lambda x: x.isNotNull()))
    deduplicated_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    return (
        deduplicated_df.withColumn(
            partition_column, F.pmod(F.xxhash64("id"), F.lit(num_partitions))
        ),
        num_partitions,
    )


@dataclass(frozen=True)
class _Shard:
    """An index shard: vectors sorted by id, with their positions grouped by segment in ``postings``.

    Each segment has one entry in ``dimensions`` and ``lengths``, and its minimum and maximum values
    in ``lows`` and ``highs``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    postings: np.ndarray
    dimensions: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> _Shard:
        positions, dimensions = (axis.astype(np.int32) for axis in vectors.nonzero())
        values = vectors[positions, dimensions]
        step = np.abs(values).max(initial=0) // _IMPACT_LEVELS + 1
        impacts = np.sign(values) * ((np.abs(values) - 1) // step + 1)
        order = np.lexsort((-np.abs(impacts), impacts < 0, dimensions))
        dimensions = dimensions[order]
        impacts = impacts[order]
        segment_starts = np.flatnonzero(
            np.diff(dimensions, prepend=-1) | np.diff(impacts, prepend=0)
        )
        lengths = np.diff(segment_starts, append=len(order)).astype(np.int32)
        lows, highs = (
            ufunc.reduceat(values[order], segment_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        return cls(
            ids,
            vectors,
            positions[order],
            dimensions[segment_starts],
            lows,
            highs,
            lengths,
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> _Shard:
        ids, vectors, *rest = (
            row[field.name][0].values.to_numpy() for field in fields(cls)
        )
        return cls(ids, vectors.reshape(len(ids), -1), *rest)

    def to_row(self) -> dict[str, pa.Array]:
        return {
            name: matrix_to_list_array(values.reshape(1, -1))
            for name, values in vars(self).items()
        }

    def possible_members(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the positions of all candidate vectors that cannot be pruned from the top ``k``."""
        num_vectors = len(self.ids)
        candidates = np.arange(num_vectors)
        weights = query[self.dimensions].astype(np.float64)
        segment_bounds = np.maximum(weights * self.lows, weights * self.highs)
        order = np.argsort(-np.abs(segment_bounds))[: np.count_nonzero(segment_bounds)]
        if num_vectors <= k or not len(order):
            return candidates

        starts = lengths_to_offsets(self.lengths)
        cum_lengths = np.cumsum(self.lengths[order])
        batch_ends = np.unique(
            np.searchsorted(
                cum_lengths, cum_lengths[-1] * np.arange(1, _WAVES + 1) / _WAVES
            )
            + 1
        )
        accumulators = np.zeros(num_vectors)
        kth_best = -np.inf
        for batch, batch_end in zip(np.split(order, batch_ends[:-1]), batch_ends):
            lengths = self.lengths[batch]
            positions = self.postings[concat_ranges(starts[batch], lengths)]
            accumulators += np.bincount(
                positions, np.repeat(segment_bounds[batch], lengths), num_vectors
            )

            # A vector is in one segment per dimension, so only each dimension's largest bound counts.
            remaining_bounds = np.zeros(len(query))
            np.maximum.at(
                remaining_bounds,
                self.dimensions[order[batch_end:]],
                segment_bounds[order[batch_end:]],
            )
            top_positions = np.argpartition(-accumulators, min(4 * k, num_vectors - 1))[
                : 4 * k
            ]
            kth_best = max(kth_best, np.sort(self.vectors[top_positions] @ query)[-k])
            # The tolerance covers rounding error in bounds too large to represent exactly as doubles.
            candidates = np.flatnonzero(
                (accumulators + remaining_bounds.sum()) * (1 + 1e-9) >= kth_best
            )
            if (
                remaining_bounds.sum() < kth_best
                and len(candidates) <= _RESCORE_FRACTION * num_vectors
            ):
                break
        return candidates


def _build_shard_index(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    shard = _Shard.of(rows["id"].to_numpy(), to_padded_matrix(rows["vector"]))
    return pa.table({"shard": rows["shard"][:1], **shard.to_row()})


def _search_shard(
    shard_row: pa.Table, query_block: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(shard_row) and len(query_block):
        shard = _Shard.from_row(shard_row)
        queries = to_padded_matrix(query_block["vector"], shard.vectors.shape[1])
        max_magnitudes = np.abs(shard.vectors.astype(np.float64)).max(axis=0)
        if (np.abs(queries.astype(np.float64)) @ max_magnitudes).max() >= 2.0**62:
            raise OverflowError(
                "The vectors are too large for 64-bit scores; scale them down"
            )
        for query_id, query in zip(query_block["id"].to_numpy(), queries):
            is_skipped = (shard.ids == query_id) & skip_own_id
            candidates = shard.possible_members(query, k + int(is_skipped.any()))
            candidates = candidates[~is_skipped[candidates]]
            scores = shard.vectors[candidates] @ query
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                [
                    np.full(len(top_k), query_id),
                    shard.ids[candidates[top_k]],
                    scores[top_k],
                ]
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )
