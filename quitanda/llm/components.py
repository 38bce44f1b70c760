"""Duplicate clusters as connected components, each labeled with its smallest id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.llm.tasks import ship_library
from quitanda.operators.graphs import connected_components
from quitanda.operators.joins import join_dimension
from quitanda.sources.parquet import WorkTables, materialize

# Session config key and default for the maximum number of edges resolved in a single task.
EDGES_PER_TASK = "spark.quitanda.linksPerTask"
_DEFAULT_EDGES_PER_TASK = 1_000_000


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union edges into ``roots`` in place, mapping each node to the smallest index in its component."""
    while len(src):
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each ``id`` in the edges (``a``, ``b``) with ``root``, its component's smallest id.

    The edges are counted first. If they fit in one task (16 MB by default), they are resolved
    there; otherwise distributed graph contraction is used, with the same result.
    """
    spark = edges.sparkSession
    ship_library(spark)
    with WorkTables() as work:
        edges = work.cached(edges.select("a", "b"))
        if edges.count() <= int(
            spark.conf.get(EDGES_PER_TASK, str(_DEFAULT_EDGES_PER_TASK))
        ):
            roots = edges.repartition(1).mapInArrow(
                _resolve_local_components, "id long, root long"
            )
        else:
            members = connected_components(edges)
            min_ids = members.groupBy("component").agg(F.min("node").alias("root"))
            roots = join_dimension(members, min_ids, "component").select(
                F.col("node").alias("id"), "root"
            )
        return materialize(roots, "roots")


def _resolve_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        ids, indices = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
        roots = np.arange(len(ids))
        merge_roots(roots, *indices.reshape(2, -1))
        yield pa.record_batch({"id": ids, "root": ids[roots]})
