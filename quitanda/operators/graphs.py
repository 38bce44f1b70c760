"""Connected components and PageRank, implemented as iterative joins and aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quitanda.operators.joins import HotKeys, is_broadcastable, join_dimension
from quitanda.session import checkpointed
from quitanda.sources.parquet import WorkTables, materialize

# Spark replans after every shuffle, so checkpoint periodically to truncate the lineage.
_SHUFFLES_PER_CHECKPOINT = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge (``a``, ``b``) in both directions, preserving the other columns."""
    pairs = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges.select(
        F.inline(pairs), *(c for c in edges.columns if c not in ("a", "b"))
    )


def ordered_endpoints(src_col: str, dst_col: str) -> tuple[Column, Column]:
    """Return an edge's smaller endpoint as ``a`` and its larger endpoint as ``b``."""
    return F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, a member node's ID.

    Each step contracts every node into its neighbour with the lowest hash. This shrinks any graph
    by a constant factor on average, so even a long chain converges in O(log n) steps
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with WorkTables() as work_tables:
        edges = work_tables.add(edges.select("a", "b"), "edges")
        merges = []
        while not merges or not edges.isEmpty():
            merges.append(
                work_tables.add(
                    _merge_into_neighbours(edges, step=len(merges)), "merges"
                )
            )
            prev_edges, edges = edges, work_tables.add(
                _contract_edges(edges, merges[-1]), "edges"
            )
            work_tables.release(prev_edges)

        components = merges.pop()
        for mapping in reversed(merges):
            resolved = join_dimension(
                mapping, components.toDF("component", "final"), "component", "left"
            )
            final_component = F.coalesce("final", "component")
            components = resolved.select("node", final_component.alias("component"))
        return materialize(components, "components")


def _merge_into_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def hash_priority(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(step), node).alias("hash"), F.col(node).alias("node")
        )

    min_priority = F.min(hash_priority("b"))
    # On even steps a node cannot select itself, which merges all leaves into their hub at once.
    # On odd steps it can, which allows the last two nodes of a component to merge.
    if step % 2:
        min_priority = F.least(min_priority, hash_priority("a"))
    return (
        symmetrize_edges(edges)
        .groupBy("a")
        .agg(min_priority["node"])
        .toDF("node", "component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for side in ("a", "b"):
        relabelled = join_dimension(
            relabelled, mapping.toDF(side, f"new_{side}"), side, keys_from=edges
        )
    cross_edges = relabelled.where(F.col("new_a") != F.col("new_b"))
    return cross_edges.select(*ordered_endpoints("new_a", "new_b")).distinct()


class _SparseMatrix:
    """A sparse matrix (``source``, ``target``, ``weight``) prepared for repeated multiplication."""

    def __init__(self, entries: DataFrame, work_tables: WorkTables) -> None:
        materialized = work_tables.add(entries, "matrix")
        self._hubs = HotKeys.find(materialized, "source")
        if is_broadcastable(materialized):
            self._entries = F.broadcast(materialized)
        else:
            keys = self._hubs.join_columns
            partitioned = (
                self._hubs.salted(materialized)
                .repartition(*keys)
                .sortWithinPartitions(*keys)
            )
            self._entries = partitioned.persist()
            work_tables.callback(partitioned.unpersist)
            # Populate the cache so Spark knows its partitioning and shuffles only the vectors.
            self._entries.count()

    def times(self, vector: DataFrame) -> DataFrame:
        replicated_vector = self._hubs.copied(
            vector.withColumnRenamed("node", "source")
        )
        return (
            self._entries.join(replicated_vector, self._hubs.join_columns)
            .groupBy(F.col("target").alias("node"))
            .agg(F.sum(F.col("weight") * F.col("score")).alias("score"))
        )


def pagerank(
    nodes: DataFrame, factors: Sequence[DataFrame], iterations: int, damping: float
) -> DataFrame:
    """Return the ``score`` of each ``node`` after ``iterations`` steps from uniform scores.

    The transition matrix is the product of the sparse ``factors`` (``source``, ``target``,
    ``weight``), so its dense blocks are never materialized. Every node must have both incoming and
    outgoing edges.
    """
    init_score = 1 / max(nodes.count(), 1)
    scores = nodes.select("node", F.lit(init_score).alias("score"))
    checkpoint_interval = max(_SHUFFLES_PER_CHECKPOINT // len(factors), 1)
    with WorkTables() as work_tables:
        matrices = [_SparseMatrix(entries, work_tables) for entries in factors]
        for iteration in range(1, iterations + 1):
            for matrix in matrices:
                scores = matrix.times(scores)
            scores = scores.withColumn(
                "score", (1 - damping) * init_score + damping * F.col("score")
            )
            if iteration % checkpoint_interval == 0 or iteration == iterations:
                scores = checkpointed(scores)
    return scores
