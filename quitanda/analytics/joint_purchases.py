"""Market basket analysis. A basket is the set of products or categories in an order."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.marketplace import Marketplace, Source
from quitanda.operators.baskets import Baskets
from quitanda.operators.graphs import connected_components, pagerank
from quitanda.operators.joins import join_dimension
from quitanda.sources.parquet import materialize


def _product_baskets(spark: SparkSession, source: Source) -> Baskets:
    return Baskets(
        Marketplace.of(spark, source).items, basket="order_id", item="product_id"
    )


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    baskets = _product_baskets(spark, source)
    pairs = materialized_pairs = materialize(baskets.repeated_pairs(), "repeated-pairs")
    for side in ("a", "b"):
        order_counts = baskets.baskets_per_item().toDF(side, f"orders_{side}")
        pairs = join_dimension(pairs, order_counts, side, keys_from=materialized_pairs)
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("together").alias("orders_together"),
        "orders_a",
        "orders_b",
        (F.col("together") * baskets.count() / lift_denominator).alias("lift"),
    )


def product_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group products into connected components, linking pairs that share at least two orders.

    The group id is the component's smallest product id. Isolated products form singleton groups.
    """
    baskets = _product_baskets(spark, source)
    components = connected_components(baskets.links())
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    products = baskets.members.select(F.col("item").alias("node")).distinct()
    return products.join(
        join_dimension(components, groups, "component"), "node", "left"
    ).select(
        F.col("node").alias("product_id"),
        F.coalesce("group_id", "node").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def product_centrality(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared orders."""
    baskets = _product_baskets(spark, source)
    nodes, transitions = baskets.random_walk()
    scores = nodes.join(pagerank(nodes, transitions, iterations, damping), "node")
    products = baskets.neighbour_counts().join(scores, "item")
    return products.select(F.col("item").alias("product_id"), "neighbours", "score")


def frequent_category_sets(
    spark: SparkSession,
    source: Source,
    min_orders: int = 3,
    inverse_support: int = 1000,
) -> DataFrame:
    """Mine frequent category itemsets of any size with FP-Growth.

    An itemset needs at least ``min_orders`` orders and support of at least ``1 / inverse_support``.
    """
    market = Marketplace.of(spark, source)
    items = market.with_category(market.items.where(F.col("order_id").isNotNull()))
    # Each set has at most one entry per translation table row, regardless of order size.
    baskets = items.groupBy("order_id").agg(F.collect_set("category_en").alias("items"))
    baskets = materialize(baskets.select("items"), "category-baskets")
    order_count = baskets.count()
    min_count = max(min_orders, math.ceil(order_count / inverse_support))
    # Lower the count threshold by 0.5 so rounding in FPGrowth cannot drop a qualifying itemset.
    min_support = min((min_count - 0.5) / max(order_count, 1), 1.0)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    return itemsets.where(F.col("freq") >= min_count).select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / order_count).alias("support"),
    )
