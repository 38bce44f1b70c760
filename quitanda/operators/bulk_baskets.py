"""Exact item co-occurrence for very large baskets, without enumerating their pairs.

* Items that appear in exactly the same bulk baskets are *equivalent*. Each equivalence class has
  one representative, so a few huge baskets reduce to a few items regardless of their overlap.
* An item's largest bulk basket is its *anchor*. Two items that share two bulk baskets also share
  one that is the anchor of neither, so candidate pair generation can skip anchors.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.functions.numbers import sum_or_zero
from quitanda.operators.aggregates import union_by_name
from quitanda.operators.graphs import symmetrize_edges, ordered_endpoints
from quitanda.operators.joins import HotKeys, join_dimension, tiled_join
from quitanda.operators.twins import find_equivalent_items
from quitanda.sources.parquet import materialize


class BulkBaskets:
    """Large baskets, as materialized, distinct rows of ``basket``, ``item`` and basket ``size``."""

    def __init__(self, members: DataFrame) -> None:
        self.members = members

    def with_shared(self, pairs: DataFrame) -> DataFrame:
        """Add ``bulk``, the number of bulk baskets that contain both items of each pair.

        ``pairs`` must be materialized, with columns ``a``, ``b`` and ``together``. Each basket of
        the less frequent item is probed for the other item.
        """
        matched = pairs.select("a", "b")
        for end in ("a", "b"):
            counts = self._twins.select("item", "baskets").toDF(end, f"baskets_{end}")
            matched = join_dimension(matched, counts, end, keys_from=pairs)
        a_is_rarer = F.col("baskets_a") <= F.col("baskets_b")
        probes = matched.withColumns(
            {
                "rarer": F.when(a_is_rarer, F.col("a")).otherwise(F.col("b")),
                "item": F.when(a_is_rarer, F.col("b")).otherwise(F.col("a")),
                "baskets": F.least("baskets_a", "baskets_b"),
            }
        )
        item_baskets = join_dimension(
            self.members, self._twins.select("item", "baskets"), "item"
        )
        item_baskets = item_baskets.select(
            F.col("item").alias("rarer"), "basket", "baskets"
        )
        probes = tiled_join(
            probes.drop("baskets_a", "baskets_b"), item_baskets, "rarer", "baskets"
        )
        hot_keys = HotKeys.find(
            symmetrize_edges(pairs).withColumnRenamed("a", "item"), "item"
        )
        hits = hot_keys.salted(probes).join(
            hot_keys.copied(self.members), ["basket", *hot_keys.join_columns]
        )
        return (
            union_by_name([pairs, hits.select("a", "b", F.lit(1).alias("bulk"))])
            .groupBy("a", "b")
            .agg(
                sum_or_zero("together").alias("together"),
                sum_or_zero("bulk").alias("bulk"),
            )
        )

    def repeated_pairs(self) -> DataFrame:
        """Return pairs ``a`` < ``b`` whose co-occurrence count, ``together``, is at least two.

        Pairs of equivalent items appear twice.
        """
        pairs = representative_pairs = materialize(
            self._repeated_representatives(), "representative-pairs"
        )
        class_sizes = self._twins.where(F.col("item") == F.col("twin")).select(
            "twin", "twins"
        )
        for end in ("a", "b"):
            pairs = join_dimension(
                pairs,
                class_sizes.toDF(end, f"twins_{end}"),
                end,
                keys_from=representative_pairs,
            )
        for end in ("a", "b"):
            items = self._twins.select("twin", "twins", F.col("item").alias(end))
            keyed_pairs = pairs.withColumnsRenamed(
                {end: "twin", f"twins_{end}": "twins"}
            )
            pairs = tiled_join(keyed_pairs, items, "twin", "twins").drop(
                "twin", "twins"
            )
        return pairs.where(F.col("a") != F.col("b")).select(
            *ordered_endpoints("a", "b"), "together"
        )

    def links(self) -> DataFrame:
        """Return a reduced edge list (``a``, ``b``) with the connectivity of ``repeated_pairs``."""
        star_edges = (
            self._twins.where(F.col("baskets") >= 2)
            .select("twin", "item")
            .toDF("a", "b")
        )
        edges = union_by_name([star_edges, self._repeated_representatives()])
        return edges.where(F.col("a") != F.col("b")).select("a", "b")

    def neighbour_counts(self) -> DataFrame:
        """Count each ``item``'s ``neighbours``: those in its anchor plus those only outside it."""
        representatives = self._representatives.select(
            "basket", "size", "item", "twins"
        )
        cooccurrences = tiled_join(
            self._outside_anchor("twin"), representatives, "basket", "size"
        )
        outside_counts = (
            cooccurrences.select("twin", "anchor_twin.basket", "item", "twins")
            .distinct()
            .join(self._representatives, ["basket", "item"], "left_anti")
            .groupBy("twin")
            .agg(F.sum("twins").alias("outside"))
        )
        items = join_dimension(
            self._twins, materialize(outside_counts, "neighbours"), "twin", "left"
        )
        neighbour_count = F.col("anchor.size") - 1 + F.coalesce("outside", F.lit(0))
        return items.select("item", neighbour_count.alias("neighbours"))

    @cached_property
    def _twins(self) -> DataFrame:
        """The output of ``find_equivalent_items``, with each item's ``anchor`` (size, basket)."""
        return find_equivalent_items(
            self.members, F.max(F.struct("size", "basket")).alias("anchor")
        )

    @cached_property
    def _representatives(self) -> DataFrame:
        """The ``members`` rows of class representatives, with the columns of ``_twins``."""
        representatives = self._twins.where(F.col("item") == F.col("twin"))
        return materialize(
            join_dimension(self.members, representatives, "item"), "representatives"
        )

    def _outside_anchor(self, end: str) -> DataFrame:
        """Return representatives in their non-anchor baskets, as ``{end}`` and ``anchor_{end}``."""
        non_anchor = self._representatives.where(
            F.col("basket") != F.col("anchor.basket")
        )
        renames = {"item": end, "anchor": f"anchor_{end}"}
        return non_anchor.select("basket", "size", *renames).withColumnsRenamed(renames)

    def _repeated_representatives(self) -> DataFrame:
        """Return representative pairs ``a`` <= ``b`` with a ``together`` count of at least two."""
        cooccurrences = tiled_join(
            self._outside_anchor("a"), self._outside_anchor("b"), "basket", "size"
        )
        # The join can miss one shared basket: the smaller anchor, if it contains the other item.
        smaller_anchor = F.least("anchor_a", "anchor_b")["basket"]
        other_item = F.when(
            F.col("anchor_a") <= F.col("anchor_b"), F.col("b")
        ).otherwise(F.col("a"))
        pairs = (
            cooccurrences.where(F.col("a") <= F.col("b"))
            .select("a", "b", smaller_anchor.alias("basket"), other_item.alias("item"))
            .groupBy("a", "b", "basket", "item")
            .count()
            .join(self._representatives, ["basket", "item"], "left")
        )
        total_count = F.col("count") + F.isnotnull("size").cast("int")
        return pairs.select("a", "b", total_count.alias("together")).where(
            F.col("together") >= 2
        )
