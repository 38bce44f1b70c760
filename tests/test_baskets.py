"""Tests for basket pairs, components and PageRank against brute force, across bulk size thresholds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quitanda import Marketplace
from quitanda.analytics.joint_purchases import product_centrality, product_groups
from quitanda.operators import bulk_baskets, twins
from quitanda.operators.baskets import Baskets
from quitanda.operators.graphs import connected_components, pagerank
from quitanda.schemas import ITEMS
from quitanda.session import settings, get_shared_folder
from quitanda.sources import files
from quitanda.sources.parquet import materialize
from tests.support import LARGE_DATA_CONF, assert_same_rows, recording, collect_rows


def make_edge_case_baskets() -> dict[str, set[str]]:
    """Generate baskets with large overlaps, duplicates, a hot item and IDs that collide with item IDs."""
    rng = random.Random(3)
    items = [str(index) for index in range(150)]
    itemsets = [items[:60], items[40:90], items[40:90], items[55:75] + items[140:]]
    itemsets += [["", "alone"], ["x"]]
    itemsets += [
        rng.sample(items, rng.randrange(1, 9)) + ["hot"] * (n % 2) for n in range(110)
    ]
    return {str(index): set(itemset) for index, itemset in enumerate(itemsets)}


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_pagerank(pair_counts: Counter, iterations: int) -> dict[str, float]:
    adjacency = defaultdict(dict)
    for (a, b), count in pair_counts.items():
        adjacency[a][b] = adjacency[b][a] = count
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        contributions = {
            item: scores[item] / sum(adjacency[item].values()) for item in adjacency
        }
        for item in adjacency:
            incoming_score = sum(
                contributions[neighbour] * count
                for neighbour, count in adjacency[item].items()
            )
            scores[item] = 0.15 / len(adjacency) + 0.85 * incoming_score
    return scores


@pytest.mark.parametrize(
    "largest_ordinary, changes", [(1, {}), (6, LARGE_DATA_CONF), (20, {}), (99, {})]
)
def test_results_are_independent_of_bulk_basket_threshold(
    spark, largest_ordinary, changes
):
    items_by_basket = make_edge_case_baskets()
    rows = [
        (basket_id, item)
        for basket_id, items in items_by_basket.items()
        for item in items
    ]
    rows += [*rows[:50], (None, "1"), ("1", None)]
    df = spark.createDataFrame(rows, "b string, i string")
    pair_counts = Counter(
        pair
        for items in items_by_basket.values()
        for pair in combinations(sorted(items), 2)
    )
    repeated_pairs = {pair: count for pair, count in pair_counts.items() if count >= 2}
    neighbour_counts = Counter(item for pair in pair_counts for item in pair)

    with settings(spark, changes):
        baskets = Baskets(df, "b", "i", largest_ordinary)
        assert_same_rows(
            collect_rows(baskets.repeated_pairs()),
            [(*p, n) for p, n in repeated_pairs.items()],
        )
        assert reference_connected_components(
            collect_rows(baskets.links())
        ) == reference_connected_components(repeated_pairs)
        assert_same_rows(
            collect_rows(baskets.neighbour_counts()), list(neighbour_counts.items())
        )
        nodes_df, transitions = baskets.random_walk()
        scores_df = pagerank(nodes_df, transitions, iterations=3, damping=0.85)
        scores_df = nodes_df.join(scores_df, "node").drop("node")
        assert_same_rows(
            collect_rows(scores_df), list(reference_pagerank(pair_counts, 3).items())
        )


def test_large_overlapping_baskets_are_not_expanded_into_pairs(spark):
    # Expanding these three baskets into item pairs would produce 15 billion rows.
    item_ranges = {"a": (0, 100_000), "b": (50_000, 150_000), "c": (140_000, 240_000)}
    bounds = [(basket_id, *item_range) for basket_id, item_range in item_ranges.items()]
    df = spark.createDataFrame(bounds, "b string, x int, y int")
    df = df.select("b", F.explode(F.sequence("x", F.col("y") - 1)).alias("i"))
    baskets = Baskets(df.withColumn("i", F.col("i").cast("string")), "b", "i")
    assert baskets.links().count() == (50_000 - 1) + (10_000 - 1)
    assert dict(
        collect_rows(baskets.neighbour_counts().groupBy("neighbours").count())
    ) == {
        99_999: 180_000,
        149_999: 50_000,
        189_999: 10_000,
    }


def test_identical_large_orders_are_not_expanded_into_pairs(spark):
    items_df = spark.range(40 * 5000).selectExpr(
        "string(id % 40) AS order_id",
        "string(id div 40) AS product_id",
        "1d AS price",
        "1d AS freight_value",
    )
    marketplace = Marketplace({ITEMS: items_df})
    with recording(bulk_baskets, "tiled_join") as join_calls:
        groups_df = (
            product_groups(spark, marketplace).groupBy("group_id", "group_size").count()
        )
        centrality_pdf = product_centrality(spark, marketplace, iterations=2).toPandas()
    assert collect_rows(groups_df) == [("0", 5000, 5000)]
    assert list(centrality_pdf.neighbours) == [4999] * 5000
    assert list(centrality_pdf.score) == pytest.approx([1 / 5000] * 5000)
    assert join_calls and all(joined_df.count() <= 40 for _, joined_df in join_calls)


def test_items_with_colliding_hashes_are_equivalent_only_if_baskets_match(
    spark, monkeypatch
):
    monkeypatch.setattr(twins, "_digest", lambda: F.count("*"))
    baskets_by_item = {
        "a": "12",
        "b": "12",
        "c": "13",
        "d": "123",
        "e": "123",
        "f": "3",
    }
    rows = [
        (basket, item) for item in baskets_by_item for basket in baskets_by_item[item]
    ]
    basket_items_df = materialize(
        spark.createDataFrame(rows, "basket string, item string"), "test"
    )
    actual = collect_rows(
        twins.find_equivalent_items(basket_items_df).select("item", "twin", "twins")
    )
    assert sorted(actual) == list(zip("abcdef", "abcddf", (1, 1, 1, 2, 2, 1)))


def test_connected_components_cleans_up_intermediate_files(spark):
    existing_entries = set(
        files.list_folder(spark, get_shared_folder(spark), with_hidden=True)
    )
    components_df = connected_components(
        spark.range(6).selectExpr("id AS a", "id + 1 AS b")
    )
    (new_entry,) = (
        set(files.list_folder(spark, get_shared_folder(spark), with_hidden=True))
        - existing_entries
    )
    assert new_entry.startswith("components") and components_df.count() == 7


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(1000)]
    edges += [(2000, leaf) for leaf in range(2001, 2500)]
    edges += [
        (rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(300)
    ]
    edges += [(5000, 5000), (5001, 5002), (5002, 5001)]
    nodes_by_component = defaultdict(set)
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)
