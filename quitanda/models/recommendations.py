"""Top-N product recommendations based on co-purchases.

The co-occurrence count of two products is the number of buyers who bought both, at any time. A
product's score for a buyer is the maximum of its overall purchase probability and its conditional
probability given each product they have purchased. Three optimisations give the same result as
scoring the full catalogue for every buyer:

* Products with identical buyer sets form an equivalence class. They have the same scores and
  buyers, so one representative is used until the final recommendations are expanded.
* Each source product has a candidate list sorted by descending score. A buyer with a short history
  can have purchased only a few of its entries, so the top of each list is sufficient. These top
  lists are merged within a single row.
* For longer histories, one page of each list is read, and further pages only if the list could
  still beat the buyer's Nth best candidate (Fagin, Lotem and Naor, "Optimal aggregation algorithms
  for middleware", 2001). This costs one page per purchased product, unless a list starts with
  products the buyer has already purchased, which must be skipped.

Purchases are aggregated and joined on hash codes, which are cheaper to shuffle than ids. A
candidate's equivalence class is identified by ``products``: its first few sorted product ids,
which also serve as the tie-breaker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.analytics.customers import CUSTOMER_KEY
from quitanda.functions import ColumnOrName, as_column
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import union_by_name
from quitanda.operators.baskets import Baskets
from quitanda.operators.codes import HashEncoder
from quitanda.operators.graphs import symmetrize_edges
from quitanda.operators.joins import join_dimension
from quitanda.operators.ordering import Neighbour, SortedGroups, row_number
from quitanda.operators.twins import find_equivalent_items
from quitanda.session import get_shuffle_partitions
from quitanda.sources.parquet import WorkTables, materialize

# Weight of the smoothing prior, in buyers. It stabilises scores based on small samples.
PRIOR_BUYERS = 50

_PAGE_SIZE = 16
# Selects the strategy for reading a buyer's candidate lists. It does not affect results.
_MAX_SHORT_HISTORY_SIZE = 24


def purchase_histories(
    market: Marketplace,
    buyer: ColumnOrName = CUSTOMER_KEY,
    product: ColumnOrName = "product_id",
) -> DataFrame:
    """Return distinct (``buyer``, ``product``) pairs, as ids or the given expressions over them."""
    orders = market.with_customer(market.orders, CUSTOMER_KEY).withColumn(
        "buyer", as_column(buyer)
    )
    items = market.items.where(F.col("product_id").isNotNull())
    items = items.select("order_id", as_column(product).alias("product"))
    purchases = join_dimension(items, orders.select("order_id", "buyer"), "order_id")
    return purchases.select("buyer", "product").distinct()


def _build_catalogue(
    baskets: Baskets, twins: DataFrame, products: HashEncoder, count: int
) -> DataFrame:
    """Return each representative ``item`` with its ``products``, ``buyers`` and ``share``."""
    decoded = twins.join(products.table("item", "product"), "item")
    # Equivalent products tie on score, so only the first `count` per class can be recommended.
    rank = F.row_number().over(Window.partitionBy("twin").orderBy("product"))
    class_products = decoded.withColumn("number", rank).where(F.col("number") <= count)
    class_products = class_products.groupBy("twin").agg(
        F.sort_array(F.collect_list("product"))
    )
    popularity = baskets.baskets_per_item().toDF("item", "buyers")
    popularity = popularity.withColumn("share", F.col("buyers") / baskets.count())
    return popularity.join(class_products.toDF("item", "products"), "item")


def _related_candidates(
    baskets: Baskets, catalogue: DataFrame, work_tables: WorkTables
) -> DataFrame:
    """Return the ``products`` whose ``score`` given a ``source`` exceeds their overall share."""
    pairs = symmetrize_edges(work_tables.add(baskets.repeated_pairs(), "pairs"))
    pairs = pairs.withColumnsRenamed({"a": "source", "b": "item"})
    related = join_dimension(
        pairs, catalogue.select(F.col("item").alias("source"), "buyers"), "source"
    )
    related = join_dimension(related, catalogue.drop("buyers"), "item", keys_from=pairs)
    # Discount the first co-occurrence, since any two products can co-occur once by chance.
    smoothed_count = F.col("together") - 1 + PRIOR_BUYERS * F.col("share")
    related = related.withColumn(
        "score", smoothed_count / (F.col("buyers") + PRIOR_BUYERS)
    )
    related = related.where(F.col("score") > F.col("share"))
    return work_tables.add(related.select("source", "products", "score"), "related")


def _top_candidates(candidates: DataFrame, count: int, per: str = "buyer") -> DataFrame:
    # Spark applies the rank limit in each task before the window shuffle, so groups stay small.
    rank = F.row_number().over(
        Window.partitionBy(per).orderBy(F.desc("score"), "products")
    )
    ranked = candidates.select(per, rank.alias("place"), "products", "score")
    return ranked.where(F.col("place") <= count)


def _top_list_entry(score: Column) -> Column:
    """Build a top-list entry. The score is negated so that the highest sorts first."""
    return F.struct("products", (-score).alias("negated"))


def _merge_top_lists(df: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products from each ``buyer``'s ``entries``.

    An entry with a null score marks a class that the buyer has already purchased.
    """
    df = df.withColumn("entries", F.sort_array("entries"))

    def is_best_of_class(entry: Column, index: Column) -> Column:
        # A purchase marker sorts before the candidates of its class, which excludes them all.
        previous = F.get("entries", index - 1)
        return entry.negated.isNotNull() & ~entry.products.eqNullSafe(previous.products)

    def expand_products(entry: Column) -> Column:
        negated_score = entry.negated.alias("negated")
        return F.transform(
            entry.products, lambda product: F.struct(negated_score, product.alias("id"))
        )

    candidates = F.flatten(
        F.transform(F.filter("entries", is_best_of_class), expand_products)
    )
    top_products = F.posexplode(F.slice(F.sort_array(candidates), 1, count)).alias(
        "index", "offer"
    )
    df = df.select("buyer", top_products)
    return df.select("buyer", F.col("index") + 1, "offer.id", -F.col("offer.negated"))


def _recommend_from_top_lists(
    members: DataFrame,
    buyer_lookup: DataFrame,
    catalogue: DataFrame,
    related: DataFrame,
    count: int,
) -> DataFrame:
    """Return recommendations for buyers with short purchase histories.

    If a buyer has purchased ``size`` classes, the first ``count + size`` entries of a list include
    at least ``count`` unpurchased ones, so no later entry can reach their top ``count``.
    """
    max_depth = count + _MAX_SHORT_HISTORY_SIZE
    buyer_depth = count + F.col("size").cast("int")
    # Each list starts with a purchase marker for its source, which the buyer has already bought.
    markers = catalogue.select(
        F.col("item").alias("source"), "products", F.lit(0).alias("place")
    )
    keyed_entries = F.collect_list(
        F.struct("place", _top_list_entry(F.col("score")).alias("entry"))
    )
    top_lists = union_by_name(
        [markers, _top_candidates(related, max_depth, per="source")]
    ).groupBy("source")
    top_lists = materialize(
        top_lists.agg(F.sort_array(keyed_entries)["entry"]).toDF("item", "entries"),
        "heads",
    )
    top_items = catalogue.orderBy(F.desc("share"), "products").limit(max_depth)
    keyed_entries = F.collect_list(
        F.struct(-F.col("share"), _top_list_entry(F.col("share")).alias("entry"))
    )
    best_sellers = materialize(
        top_items.agg(F.sort_array(keyed_entries)["entry"].alias("entries")), "heads"
    )

    def with_top_lists(df: DataFrame) -> DataFrame:
        df = join_dimension(df, top_lists, "item", keys_from=members)
        return df.withColumn("entries", F.slice("entries", 1, buyer_depth))

    # Join single-product buyers to their ids first, to avoid shuffling the lists by buyer.
    single_item = with_top_lists(
        members.where(F.col("size") == 1).join(buyer_lookup, "basket")
    )
    multi_item = with_top_lists(members.where(F.col("size") > 1))
    # Top lists repeat and compress well, so sizing by bytes would give too few partitions.
    multi_item = multi_item.repartition(
        get_shuffle_partitions(members.sparkSession), "basket"
    )
    multi_item = multi_item.groupBy("basket", "size").agg(
        F.flatten(F.collect_list("entries")).alias("entries")
    )
    buyer_entries = union_by_name(
        [single_item, multi_item.join(buyer_lookup, "basket")]
    )
    entries = F.concat("entries", F.slice(best_sellers.scalar(), 1, buyer_depth))
    return _merge_top_lists(buyer_entries.withColumn("entries", entries), count)


def _page_key(page: Column) -> Column:
    return F.concat_ws(":", page, "source").alias("page_key")


def _paginate_candidates(
    catalogue: DataFrame, related: DataFrame, work_tables: WorkTables
) -> DataFrame:
    """Split the candidate lists into pages keyed by ``page_key``.

    Each page has its candidates in ``offers`` and the next candidate, if any, in ``following``.
    The list with a null source applies to all buyers and ranks every product by buyer share.
    """
    candidates = [related, catalogue.select("products", F.col("share").alias("score"))]
    ranked = SortedGroups.of(
        union_by_name(candidates), by=["source"], order=[F.desc("score"), "products"]
    )
    ranked = ranked.with_columns(
        place=row_number(), next=Neighbour(["products", "score"], "next")
    )
    pages = ranked.rows().groupBy(_page_key(F.ceil(F.col("place") / _PAGE_SIZE)))
    page_candidates = F.collect_list(F.struct("products", "score")).alias("offers")
    return work_tables.add(
        pages.agg(page_candidates, F.max_by("next", "place").alias("following")),
        "pages",
    )


def _read_pages(lists: DataFrame, pages: DataFrame, first: int, last: int) -> DataFrame:
    """Return pages ``first`` to ``last``, inclusive, for each (``buyer``, ``source``) list."""
    requests = lists.withColumn(
        "page", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    return join_dimension(
        requests.select("*", _page_key(F.col("page"))), pages, "page_key"
    )


def _scan_candidate_pages(
    histories: DataFrame, pages: DataFrame, count: int, work_tables: WorkTables
) -> DataFrame:
    """Return each buyer's top ``count`` candidates, doubling the pages read on each iteration."""
    buyers = histories.select("buyer").distinct()
    purchased = histories.select("buyer", "products")
    active_lists = union_by_name([histories.select("buyer", "source"), buyers])
    results, last_page = [], 0
    while not results or not active_lists.isEmpty():
        first_page = last_page + 1
        last_page = 2 * last_page + 1
        batch = _read_pages(active_lists, pages, first_page, last_page)
        scores = (
            union_by_name(
                [batch.select("buyer", F.inline("offers")), purchased, *results[-1:]]
            )
            .groupBy("buyer", "products")
            .agg(
                F.max("score").alias("score"),
                F.bool_or(F.isnull("score")).alias("is_owned"),
            )
        )
        results.append(
            work_tables.add(
                _top_candidates(scores.where("NOT is_owned"), count), "offers"
            )
        )

        thresholds = results[-1].where(F.col("place") == count)
        frontier = batch.where((F.col("page") == last_page) & F.isnotnull("following"))
        frontier = join_dimension(
            frontier.drop("offers"), thresholds, "buyer", "left", keys_from=histories
        )
        margin = F.col("following.score") - F.col("score")
        wins_tie = (margin == 0) & (F.col("following.products") < F.col("products"))
        remaining = frontier.where(F.isnull("score") | (margin > 0) | wins_tie)
        active_lists = work_tables.add(remaining.select("buyer", "source"), "lists")
    return results[-1]


def _recommend_from_pages(
    members: DataFrame,
    buyer_lookup: DataFrame,
    catalogue: DataFrame,
    related: DataFrame,
    count: int,
) -> DataFrame:
    """Return recommendations for histories of any length, distributing each one across tasks."""
    with WorkTables() as work_tables:
        # Materialize this subset so the joins are planned on its actual size, usually small.
        members = work_tables.add(members, "long-baskets")
        histories = join_dimension(
            join_dimension(members, buyer_lookup, "basket"),
            catalogue,
            "item",
            keys_from=members,
        )
        histories = histories.select("buyer", F.col("item").alias("source"), "products")
        histories = work_tables.add(histories, "long-histories")
        sources = work_tables.add(histories.select("source").distinct(), "sources")
        pages = _paginate_candidates(
            catalogue, join_dimension(related, sources, "source"), work_tables
        )
        candidates = _scan_candidate_pages(histories, pages, count, work_tables)
        candidates = candidates.withColumn("products", F.explode("products"))
        return materialize(_top_candidates(candidates, count), "offers")


def recommend_products(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return each buyer's top ``count`` unpurchased products, ranked by descending score."""
    market = Marketplace.of(spark, source)
    count = max(count, 0)
    buyer_encoder = HashEncoder.of(market.customers, CUSTOMER_KEY)
    product_encoder = HashEncoder.of(market.items, "product_id")
    with WorkTables() as work_tables:
        purchases = purchase_histories(
            market, buyer_encoder.code(), product_encoder.code()
        )
        purchases = work_tables.add(purchases.toDF("basket", "item"), "histories")
        item_classes = find_equivalent_items(purchases)
        redundant_items = item_classes.where(F.col("item") != F.col("twin")).select(
            "item", "twin"
        )
        representatives = join_dimension(
            purchases, work_tables.add(redundant_items, "twins"), "item", "left"
        ).where(F.isnull("twin"))
        baskets = Baskets(representatives, "basket", "item")
        catalogue = work_tables.add(
            _build_catalogue(baskets, item_classes, product_encoder, count), "catalogue"
        )
        related = _related_candidates(baskets, catalogue, work_tables)

        buyer_lookup = buyer_encoder.table("basket", "buyer")
        is_short = F.col("size") <= _MAX_SHORT_HISTORY_SIZE
        short_histories = baskets.members.where(is_short)
        long_histories = baskets.members.where(~is_short)
        results = [
            _recommend_from_top_lists(
                short_histories, buyer_lookup, catalogue, related, count
            )
        ]
        if not long_histories.isEmpty():
            results.append(
                _recommend_from_pages(
                    long_histories, buyer_lookup, catalogue, related, count
                )
            )
        return union_by_name(
            df.toDF(CUSTOMER_KEY, "place", "product_id", "score") for df in results
        )
