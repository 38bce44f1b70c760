"""Equivalence classes of items that occur in identical baskets, with one representative each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quitanda.operators.joins import join_dimension
from quitanda.sources.parquet import WorkTables, materialize


def _digest() -> Column:
    """Aggregate a set of baskets of any size into an order-independent hash."""
    return F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("basket")))


def find_equivalent_items(basket_items: DataFrame, *measures: Column) -> DataFrame:
    """Return each ``item`` with its aggregated ``measures`` and its equivalence class.

    The input must be materialized, distinct (``basket``, ``item``) rows. The result includes the
    basket count (``baskets``), the smallest item in the class (``twin``) and the class size,
    counting the item itself (``twins``). Items with the same digest are equivalent only if each of
    their baskets contains them all. On a hash collision, each affected item forms its own class.
    """
    items = basket_items.groupBy("item").agg(
        _digest().alias("digest"), F.count("*").alias("baskets"), *measures
    )
    with WorkTables() as work_tables:
        items = work_tables.add(items, "digests")
        with_digest = join_dimension(
            basket_items.select("basket", "item"),
            items.select("item", "digest"),
            "item",
        )
        counts = with_digest.groupBy("digest", "basket").count()
        classes = (
            items.groupBy("digest")
            .agg(F.min("item").alias("twin"), F.count("*").alias("twins"))
            .join(
                counts.groupBy("digest").agg(F.min("count").alias("twins")),
                ["digest", "twins"],
            )
        )
        classes = work_tables.add(classes.where(F.col("twins") > 1), "classes")
        defaults = {
            "twin": F.coalesce("twin", "item"),
            "twins": F.coalesce("twins", F.lit(1)),
        }
        classified = join_dimension(items, classes, "digest", "left").withColumns(
            defaults
        )
        return materialize(classified.drop("digest"), "twins")
