"""Near-duplicate embedding detection using an exact range join on normalized vectors.

On the unit sphere, a cosine similarity of at least t is a distance of at most r = sqrt(2 - 2t).
Pivots partition the sphere into Voronoi cells, and a vector's home cell is that of its nearest pivot.
If x and y are within r of each other and their nearest pivots are p and q, the triangle inequality gives

    (d(x, q) - d(x, p)) + (d(y, p) - d(y, q)) <= 2 d(x, y) <= 2r,

so one of the two is at most r further from the other's pivot than from its own. The same argument
at the point where their segment crosses the cell boundary puts one of them within r / 2 of that
boundary, which implies the first bound and is tighter. A vector is replicated only to cells that
pass both tests, and each cell then independently joins its home vectors with all vectors it holds.

Pairs are never materialized as rows: a cell returns each vector's link count and a spanning forest.
Identical vectors are deduplicated before the join, and oversized cells are split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quitanda.llm.arrays import (
    get_lengths,
    list_array,
    lengths_to_offsets,
    to_padded_matrix,
)
from quitanda.llm.components import merge_roots, find_component_roots
from quitanda.llm.frames import lookup_ids
from quitanda.llm.tasks import ship_library, slice_by_size
from quitanda.operators.joins import join_dimension
from quitanda.session import get_shuffle_partitions
from quitanda.sources.parquet import WorkTables, materialize

# Target rows per cell. Cells grow with their group up to this size, then more cells are added.
_CELL_ROWS = 2048
# Maximum number of elements in the broadcast pivot matrix. Beyond that, cells grow and are tiled.
_MAX_PIVOT_ELEMENTS = 2**20
# Maximum number of dot products that a task holds in memory at once.
_DOT_PRODUCTS_PER_BATCH = 2**20
# Widens the cell boundaries by more than any floating-point rounding error.
_TOLERANCE = 1e-6


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_rows: int = 4096,
) -> DataFrame:
    """Return each row's integer id with its ``n_links``, ``component_id`` and ``kept`` flag.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``,
    and they have the same dimension and the same value in the column ``within``. ``n_links`` counts
    the other directly linked vectors, ``component_id`` is the smallest id in the connected component,
    and ``kept`` marks that vector. ``tile_rows`` limits rows per task and never changes the result.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or its
    id or ``within`` is null. Rows that share an id are represented by their smallest valid vector
    and all get its result. Empty input returns no rows, and other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, unlike {min_cosine}")
    ship_library(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        (F.col(within).cast("string") if within else F.lit("")).alias("group"),
        F.col(vector_column).alias("vector"),
    )
    with WorkTables() as work:
        valid_vectors = work.add(_filter_valid_vectors(rows), "vectors")
        points = work.add(_deduplicate_points(valid_vectors), "points")
        assignments = work.add(
            _assign_cells(points, math.sqrt(2 - 2 * min_cosine), work), "cells"
        )
        tile_links = work.add(
            _join_cells(assignments, min_cosine, tile_rows, work), "links"
        )
        duplicates = materialize(
            _assign_components(valid_vectors, points, tile_links), "duplicates"
        )
    component_id = F.coalesce("root", "id")
    return rows.join(duplicates, "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _digest(*columns: Column | str) -> Column:
    """Hash the columns into a 128-bit key."""
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2))
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one valid vector per id, with ``point`` as the hash of its group and vector."""
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    df = df.dropna().where(is_finite & F.exists("vector", lambda x: x != 0))
    group_key = _digest(F.size("vector"), "group").alias("group")
    min_per_id = df.groupBy("id").agg(
        F.min(F.struct(group_key, "vector")).alias("least")
    )
    return min_per_id.select("id", "least.*", _digest("least").alias("point"))


def _deduplicate_points(valid_vectors: DataFrame) -> DataFrame:
    return valid_vectors.groupBy("point").agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("group").alias("group"),
        F.first("vector").alias("vector"),
    )


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms, scaled by powers of two to avoid overflow or underflow on squaring."""
    matrix = to_padded_matrix(vectors).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix, norms = _scale_vectors(vectors)
    return matrix / norms[:, None]


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return Euclidean distances between unit vectors, treating shorter ones as zero-padded."""
    width = min(left.shape[1], right.shape[1])
    return np.sqrt(np.maximum(2 - 2 * left[:, :width] @ right[:, :width].T, 0))


def _assign_cells(points: DataFrame, radius: float, work: WorkTables) -> DataFrame:
    """Add each point's ``home`` cell and the cells it is replicated to (``visits``)."""
    # More cells mean fewer comparisons per cell, but more replication across boundaries.
    n_cells = F.ceil(
        F.greatest(F.sqrt(F.count("*")) / 4, F.count("*") / _CELL_ROWS)
    ).alias("cells")
    groups = points.groupBy("group").agg(
        n_cells, F.max(F.size("vector")).alias("width")
    )
    groups = work.cached(groups)
    max_cells, width = groups.agg(F.max("cells"), F.max("width")).first()
    sample_size = min(max_cells or 1, max(_MAX_PIVOT_ELEMENTS // (width or 1), 1))
    sample = (
        points.orderBy(F.xxhash64("point"))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    pivots = _prune_close_pivots(_normalize_vectors(sample["vector"]), radius)
    partitioner = _VoronoiCells(
        points.sparkSession.sparkContext.broadcast(pivots), radius
    )
    with_cell_counts = lookup_ids(points.drop("point"), groups.drop("width"), "group")
    new_columns = {"home": F.lit(0), "visits": F.lit(None).cast("array<int>")}
    return with_cell_counts.mapInArrow(
        partitioner.place, with_cell_counts.withColumns(new_columns).schema
    )


def _prune_close_pivots(sample: np.ndarray, radius: float) -> np.ndarray:
    """Drop pivots close to an earlier one, since they would only split a cluster of duplicates."""
    is_separated = [
        (_pairwise_distances(sample[i : i + 1], sample[:i]) > max(radius, 0.01)).all()
        for i in range(len(sample))
    ]
    return sample[np.array(is_separated, bool)]


@dataclass(frozen=True)
class _VoronoiCells:
    """Assigns points to Voronoi cells. A group with n ``cells`` uses the first n pivots."""

    pivots: Broadcast
    radius: float

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                np.full(len(batch), len(self.pivots.value)), _DOT_PRODUCTS_PER_BATCH
            ):
                yield self._place(batch[row_slice])

    def _place(self, points: pa.RecordBatch) -> pa.RecordBatch:
        n_cells = points["cells"].to_numpy()
        pivots = self.pivots.value[: n_cells.max()]
        distances = _pairwise_distances(_normalize_vectors(points["vector"]), pivots)
        distances[np.arange(len(pivots)) >= n_cells[:, None]] = np.inf
        home_cells = distances.argmin(axis=1)
        min_distances = distances.min(axis=1, keepdims=True)

        threshold = self.radius + _TOLERANCE
        is_replica = distances - min_distances <= threshold
        is_replica &= (
            distances**2 - min_distances**2
            <= threshold * _pairwise_distances(pivots[home_cells], pivots)
        )
        is_replica[np.arange(len(home_cells)), home_cells] = False
        replica_cells = list_array(
            is_replica.nonzero()[1].astype(np.int32),
            lengths_to_offsets(is_replica.sum(axis=1)),
        )
        points = points.append_column("home", pa.array(home_cells, pa.int32()))
        return points.append_column("visits", replica_cells)


def _join_cells(
    assignments: DataFrame, min_cosine: float, tile_rows: int, work: WorkTables
) -> DataFrame:
    """Return each tile's linked points: ``id``, the count of ``links`` in the tile and a local ``root``.

    A tile joins a block of a cell's home points (the left side, ``hosts``) with a block of all its
    points, replicas included (the right side, ``guests``).
    """
    is_home_cell = F.col("pivot") == F.col("home")
    cell_points = assignments.withColumn(
        "pivot", F.explode(F.array_append("visits", F.col("home")))
    )
    cell_points = cell_points.withColumns(
        {
            "cell": F.concat_ws(":", "pivot", "group"),
            "visits": F.when(is_home_cell, F.col("visits")),
        }
    )
    block_counts = cell_points.groupBy("cell").agg(
        F.ceil(F.count_if(is_home_cell) / tile_rows).alias("host_blocks"),
        F.ceil(F.count("*") / tile_rows).alias("guest_blocks"),
    )
    left_block, right_block = (
        F.pmod(F.xxhash64(F.lit(side), "id"), side)
        for side in ("host_blocks", "guest_blocks")
    )

    def list_blocks(side: str) -> Column:
        return F.sequence(F.lit(0), F.col(side) - 1)

    def make_tile(left: Column, right: Column) -> Column:
        return F.struct(left.alias("hosts"), right.alias("guests"))

    right_tiles = F.transform(
        list_blocks("host_blocks"), lambda block: make_tile(block, right_block)
    )
    left_tiles = F.transform(
        list_blocks("guest_blocks"), lambda block: make_tile(left_block, block)
    )
    tiles = F.when(is_home_cell, F.array_union(right_tiles, left_tiles)).otherwise(
        right_tiles
    )
    tile_points = lookup_ids(
        cell_points, work.cached(block_counts.where(F.col("host_blocks") > 0)), "cell"
    )
    tile_points = tile_points.select("*", F.inline(tiles)).select(
        *("cell", "hosts", "guests", "id", "copies", "vector", "home", "visits"),
        (is_home_cell & (F.col("hosts") == left_block)).alias("is_host"),
        (F.col("guests") == right_block).alias("is_guest"),
    )

    def join_tile(points: pa.Table) -> pa.Table:
        return _join_tile(points, min_cosine)

    # Repartition explicitly: Spark would size tasks by input, which underestimates their cost.
    tile_key = ["cell", "hosts", "guests"]
    repartitioned = tile_points.repartition(
        get_shuffle_partitions(assignments.sparkSession), *tile_key
    )
    return repartitioned.groupBy(*tile_key).applyInArrow(
        join_tile, "id long, links long, root long"
    )


def _join_tile(points: pa.Table, min_cosine: float) -> pa.Table:
    ids, copies, home_cells = (
        points[name].to_numpy() for name in ("id", "copies", "home")
    )
    left_rows, right_rows = (
        np.flatnonzero(points[side].to_numpy()) for side in ("is_host", "is_guest")
    )
    vectors, norms = _scale_vectors(points["vector"])
    right_vectors = vectors[right_rows]
    right_norms = norms[right_rows]
    replica_cells = points["visits"].take(left_rows)
    replica_keys = (
        np.repeat(left_rows, get_lengths(replica_cells)) << 32
        | pc.list_flatten(replica_cells).to_numpy()
    )

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for row_slice in slice_by_size(
        np.full(len(left_rows), len(right_rows)), _DOT_PRODUCTS_PER_BATCH
    ):
        left_batch = left_rows[row_slice]
        cosines = (
            vectors[left_batch]
            @ right_vectors.T
            / np.outer(norms[left_batch], right_norms)
        )
        left, right = np.nonzero(cosines >= min_cosine)
        left, right = left_batch[left], right_rows[right]
        # If a pair also appears with its sides swapped, count it only where the left id is smaller.
        is_mirrored = home_cells[left] == home_cells[right]
        is_mirrored |= np.isin(left << 32 | home_cells[right], replica_keys)
        should_count = ~is_mirrored | (ids[left] < ids[right])
        left = left[should_count]
        right = right[should_count]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        merge_roots(roots, left, right)
    return pa.table({"id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _assign_components(
    valid_vectors: DataFrame, points: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Return each linked ``id`` with its component ``root`` and ``links``, counting exact duplicates."""
    forest = (
        tile_links.where(F.col("id") != F.col("root"))
        .select("id", "root")
        .toDF("a", "b")
    )
    totals = (
        points.join(
            tile_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(find_component_roots(forest), "id", "left")
        .select(
            "point",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("root", "id").alias("root"),
        )
    )
    duplicates = join_dimension(
        valid_vectors.select("id", "point"), totals.where(F.col("links") > 0), "point"
    )
    return duplicates.drop("point")
