"""Test the embedding range join and top-k search against brute-force references."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from quitanda.llm import queries
from quitanda.llm.embedding_dedup import find_embedding_duplicates
from quitanda.llm.impact_search import ImpactIndex, _Shard, quantise
from quitanda.session import settings
from quitanda.statements import load_statement
from tests.llm.support import reference_component_ids, table, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, assert_same_rows, collect_rows, sample_folder

LABELLED_SCHEMA = "vec_id long, embedding array<double>, label int"
INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


@pytest.mark.parametrize(
    "width, min_cosine, tile_rows, changes",
    [(3, 0.995, 4096, {}), (12, 0.7, 60, LARGE_DATA_CONF)],
)
def test_duplicate_counts_and_clusters_match_brute_force(
    spark, width, min_cosine, tile_rows, changes
):
    rng = np.random.default_rng(width)
    base = rng.normal(size=(700, width))
    cluster = base[0] + 0.05 * rng.normal(size=(150, width))
    vectors = rng.permutation(
        np.concatenate([base, cluster, [base[1]] * 150, 3 * base[:20]])
    )
    labels = rng.choice(3, len(vectors), p=(0.8, 0.19, 0.01))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    roots = reference_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        LABELLED_SCHEMA,
    )
    with settings(spark, changes):
        actual = collect_rows(
            find_embedding_duplicates(df, min_cosine, "label", tile_rows=tile_rows)
        )
    assert_same_rows(
        actual, [(n, adjacency[n].sum() - 1, r, n == r) for n, r in roots.items()]
    )


def test_invalid_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    unmatched = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    unmatched += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
        (8, [1.0], 1),
    ]
    unmatched += [(None, [1.0, 0.0], 1)]
    matched = [(1, [1.0, 0.0], 1), (2, [1e300, 1e298], 1), (3, [1e-300, 0.0], 1)] * 2
    vectors = with_conflicting_columns(
        table(spark, unmatched + matched, LABELLED_SCHEMA)
    )
    actual = find_embedding_duplicates(vectors, within="label")
    expected = [(n, 0, n, True) for n, _, _ in unmatched] + [
        (n, 2, 1, n == 1) for n, _, _ in matched
    ]
    assert_same_rows(collect_rows(actual), expected)


def test_empty_table_has_no_duplicates_or_neighbours(spark):
    assert (
        collect_rows(find_embedding_duplicates(table(spark, [], LABELLED_SCHEMA))) == []
    )
    empty_df = table(spark, [], INTEGER_EMBEDDING_SCHEMA)
    single_row_df = table(spark, [(1, [1])], INTEGER_EMBEDDING_SCHEMA)
    assert collect_rows(ImpactIndex.build(empty_df).search(single_row_df, 3)) == []
    assert collect_rows(ImpactIndex.build(single_row_df).search(empty_df, 3)) == []


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            n: sum(x * y for x, y in zip(v, vectors[query_id]))
            for n, v in vectors.items()
        }
        top_ids = sorted(vectors.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        results += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return results


@pytest.mark.parametrize("largest", [1, 5000], ids=["many ties", "coarse impacts"])
def test_search_matches_brute_force(spark, largest):
    matrix = np.random.default_rng(0).integers(-largest, largest + 1, (900, 6))
    matrix[::3], matrix[10] = matrix[1], 0
    vectors = dict(enumerate(matrix.tolist()))
    df = table(spark, vectors.items(), INTEGER_EMBEDDING_SCHEMA)
    index = ImpactIndex.build(df, shard_numbers=2000)
    actual = index.search(df.where("vec_id % 10 = 0"), 5, block_numbers=300)
    assert_same_rows(
        collect_rows(actual), brute_force_top_k(vectors, list(range(0, 900, 10)), 5)
    )


def test_search_prunes_most_candidates_without_losing_top_k():
    matrix = np.floor(32 * np.random.default_rng(0).normal(size=(4000, 64))).astype(
        np.int64
    )
    shard = _Shard.of(np.arange(len(matrix)), matrix)
    for query in matrix[:40]:
        candidates = shard.possible_members(query, 5)
        scores = matrix @ query
        assert len(candidates) <= len(matrix) / 4
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(candidates)


def test_search_returns_all_valid_neighbours_for_edge_case_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [-1.0]),
        (3, []),
        (-4, [0.1, 0.2, 0.3]),
    ]
    rows += [
        (None, [1.0]),
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
    ]
    vectors = with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )
    vectors = vectors.withColumn("embedding", quantise("embedding", 256))
    valid_vectors = {1: [128, -1], 2: [-256], 3: [], -4: [25, 51, 76]}
    actual = ImpactIndex.build(vectors).search(vectors, 5)
    assert_same_rows(
        collect_rows(actual), brute_force_top_k(valid_vectors, list(valid_vectors), 5)
    )


@pytest.mark.parametrize(
    "query", [queries.duplicate_embeddings, queries.nearest_embeddings]
)
def test_query_matches_reference_sql(spark, tmp_path, query):
    sample = queries.read_table(spark, sample_folder("sf0.001"), "embeddings")
    # Add a copy of each vector, either shifted by a varying offset or with null components.
    shift_expr = "transform(embedding, x -> float(x + nullif(vec_id % 40, 7) / 1000))"
    vectors = sample.union(
        sample.selectExpr("vec_id + 1001", shift_expr, "nullif(label, 3)")
    )
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/embeddings.parquet/part-*").create_view(
            "embeddings"
        )
        expected = connection.sql(load_statement(query.__name__)).fetchall()
    assert_same_rows(collect_rows(query(spark, str(tmp_path))), expected)
