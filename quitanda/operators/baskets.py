"""Exact item co-occurrence for baskets of any size.

A regular basket has few items, so enumerating its pairs has a bounded cost per row. Larger baskets
are never expanded into pairs: ``BulkBaskets`` handles them, and the two results are combined.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quitanda.functions import ColumnOrName
from quitanda.operators.aggregates import union_by_name
from quitanda.operators.bulk_baskets import BulkBaskets
from quitanda.operators.graphs import symmetrize_edges
from quitanda.operators.joins import HotKeys, join_dimension
from quitanda.sources.parquet import materialize

MAX_REGULAR_BASKET_SIZE = 64


class Baskets:
    """The set of items in each basket. Duplicates and rows with a null basket or item are ignored.

    ``members`` has one row per ``basket`` and ``item``, with the basket's ``size``.
    ``max_regular_size`` only selects how a basket is processed. It does not affect results.
    """

    def __init__(
        self,
        df: DataFrame,
        basket: str,
        item: str,
        max_regular_size: int = MAX_REGULAR_BASKET_SIZE,
    ) -> None:
        df = df.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
        df = df.select(basket, item).toDF("basket", "item")
        self.members = materialize(_distinct_with_sizes(df), "baskets")
        self._ordinary = self.members.where(F.col("size").between(2, max_regular_size))
        bulk_members = self.members.where(F.col("size") > max_regular_size)
        self._bulk = None if bulk_members.isEmpty() else BulkBaskets(bulk_members)

    def count(self) -> Column:
        """Return the number of baskets as a scalar subquery. A basket of size n has n rows."""
        rows_by_size = self.members.groupBy("size").count()
        return rows_by_size.agg(F.sum(F.col("count") / F.col("size"))).scalar()

    def baskets_per_item(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        return self.members.groupBy("item").agg(F.count("*").alias("baskets"))

    def repeated_pairs(self) -> DataFrame:
        """Return pairs ``a`` < ``b`` whose co-occurrence count, ``together``, is at least two."""
        pairs = self._repeated_in_ordinary()
        if self._bulk is None:
            return pairs
        # If a pair appears in both inputs, the first already has its full count.
        pairs = union_by_name([pairs, self._bulk.repeated_pairs()])
        return pairs.groupBy("a", "b").agg(F.max("together").alias("together"))

    def links(self) -> DataFrame:
        """Return a reduced edge list (``a``, ``b``) with the connectivity of ``repeated_pairs``."""
        edges = self._repeated_in_ordinary().select("a", "b")
        return (
            edges if self._bulk is None else union_by_name([edges, self._bulk.links()])
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct ``neighbours`` of each ``item`` that shares a basket with another."""
        pairs, counts = self._ordinary_pairs, []
        if self._bulk is not None:
            pairs = self._bulk.with_shared(pairs).where(F.col("bulk") == 0)
            counts.append(self._bulk.neighbour_counts())
        counts.append(
            symmetrize_edges(pairs).select("a", F.lit(1)).toDF("item", "neighbours")
        )
        return (
            union_by_name(counts)
            .groupBy("item")
            .agg(F.sum("neighbours").alias("neighbours"))
        )

    def random_walk(self) -> tuple[DataFrame, list[DataFrame]]:
        """Build a random walk over items, with transitions weighted by co-occurrence count.

        Returns each ``item`` with its ``node`` number, which is cheaper to shuffle than its id, and
        the sparse factors of the transition matrix. A bulk basket becomes an intermediate node
        instead of being expanded into pairs: one factor gathers its items' contributions, and the
        next scatters that sum back to each item, minus the item's own contribution.
        """
        multi_item = self.members.where(F.col("size") > 1)
        nodes = multi_item.groupBy("item").agg(
            (1 / F.sum(F.col("size") - 1)).alias("share")
        )
        nodes = materialize(
            nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )
        pairs = symmetrize_edges(self._ordinary_pairs)
        edges = join_dimension(pairs, nodes.withColumnRenamed("item", "a"), "a")
        edges = join_dimension(
            edges, nodes.select("item", "node").toDF("b", "to"), "b", keys_from=pairs
        )
        direct = _entries(edges, "node", "to", F.col("together") * F.col("share"))
        if self._bulk is None:
            return nodes.drop("share"), [direct]

        # Baskets are intermediate nodes between the two factors and use negative node numbers.
        baskets = self._bulk.members.select("basket").distinct()
        baskets = baskets.withColumn("via", -1 - F.monotonically_increasing_id())
        bulk = join_dimension(
            self._bulk.members, materialize(baskets, "nodes"), "basket"
        )
        bulk = join_dimension(bulk, nodes, "item", keys_from=self._bulk.members)
        unit_weight, share = F.lit(1.0), F.col("share")
        gather = [
            _entries(nodes, "node", "node", unit_weight),
            _entries(bulk, "node", "via", share),
        ]
        scatter = [
            _entries(bulk, "via", "node", unit_weight),
            _entries(bulk, "node", "node", -share),
        ]
        return nodes.drop("share"), [
            union_by_name(gather),
            union_by_name([direct, *scatter]),
        ]

    @cached_property
    def _ordinary_pairs(self) -> DataFrame:
        """Pairs ``a`` < ``b`` with their co-occurrence count in regular baskets, ``together``."""
        item_lists = self._ordinary.groupBy("basket").agg(
            F.collect_list("item").alias("items")
        )
        pairs = item_lists.select(F.explode("items").alias("a"), "items")
        pairs = pairs.select("a", F.explode("items").alias("b")).where(
            F.col("a") < F.col("b")
        )
        return materialize(
            pairs.groupBy("a", "b").agg(F.count("*").alias("together")), "pairs"
        )

    def _repeated_in_ordinary(self) -> DataFrame:
        """Return repeated pairs that occur in a regular basket. Counts include bulk baskets."""
        pairs = self._ordinary_pairs
        if self._bulk is not None:
            total_count = (F.col("together") + F.col("bulk")).alias("together")
            pairs = self._bulk.with_shared(pairs).select("a", "b", total_count)
        return pairs.where(F.col("together") >= 2)


def _distinct_with_sizes(df: DataFrame) -> DataFrame:
    hot_keys = HotKeys.find(df, "basket")
    if hot_keys.values:
        members = df.distinct()
        return hot_keys.join(
            members, members.groupBy("basket").agg(F.count("*").alias("size"))
        )
    # Without hot keys, every basket fits in one task, so a single shuffle is enough.
    members = df.repartition("basket").distinct()
    return members.withColumn("size", F.count("*").over(Window.partitionBy("basket")))


def _entries(
    df: DataFrame, source: ColumnOrName, target: ColumnOrName, weight: Column
) -> DataFrame:
    return df.select(source, target, weight).toDF("source", "target", "weight")
