"""Category, product and seller performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.functions import business
from quitanda.functions.numbers import percent, to_reais, sum_or_zero, sum_cents
from quitanda.functions.times import month_of, month_start, calendar_months_between
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.joins import join_dimension
from quitanda.operators.ordering import SortedGroups, Sum, row_number
from quitanda.schemas import PURCHASED_AT


def category_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, freight metrics and mean review score per category.

    Each review counts once per category in its order, regardless of the number of items.
    """
    market = Marketplace.of(spark, source)
    order_category_totals = (
        market.with_category(market.items)
        .groupBy("order_id", F.col("category_en").alias("categoria"))
        .agg(
            F.count("*").alias("item_rows"),
            sum_cents("price").alias("price_cents"),
            sum_cents("freight_value").alias("freight_cents"),
            F.count_if("frete_alto").alias("high_freight_items"),
        )
    )
    return (
        order_category_totals.join(market.order_scores, "order_id", "left")
        .groupBy("categoria")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.count("order_id").alias("order_count"),
            to_reais(F.sum("price_cents")).alias("revenue"),
            to_reais(F.sum("freight_cents")).alias("freight"),
            F.sum("high_freight_items").alias("high_freight_items"),
            F.try_divide(F.sum("score_sum"), F.sum("score_count")).alias("mean_score"),
        )
    )


def top_categories_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer state's top categories by revenue, with their share of its total."""
    market = Marketplace.of(spark, source)
    orders = market.with_customer(market.orders, "customer_state")
    sales = (
        join_dimension(
            market.with_category(market.items),
            orders,
            "order_id",
            keys_from=market.items,
        )
        .groupBy(
            F.col("customer_state").alias("estado"),
            F.col("category_en").alias("categoria"),
        )
        .agg(sum_cents("price").alias("cents"))
    )
    # Each window partition has one row per category.
    state_window = Window.partitionBy("estado")
    return sales.select(
        "estado",
        F.row_number()
        .over(state_window.orderBy(F.desc("cents"), "categoria"))
        .alias("place"),
        "categoria",
        to_reais("cents").alias("revenue"),
        percent("cents", F.sum("cents").over(state_window)).alias("share_pct"),
    ).where(F.col("place") <= market.rules.top_categories)


def product_revenue_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all products sold by revenue and compute the cumulative share of total revenue."""
    items = Marketplace.of(spark, source).items.where(F.col("product_id").isNotNull())
    products = items.groupBy("product_id").agg(
        F.count("*").alias("item_rows"), sum_cents("price").alias("cents")
    )
    ranked = SortedGroups.of(
        products, by=[], order=[F.desc("cents"), "product_id"]
    ).with_columns(
        place=row_number(), cents_so_far=Sum("cents"), all_cents=Sum("cents", "group")
    )
    return ranked.rows().select(
        "product_id",
        "item_rows",
        to_reais("cents").alias("revenue"),
        "place",
        percent("cents_so_far", "all_cents").alias("cumulative_pct"),
    )


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, late deliveries and mean review score per seller.

    Sellers with no sales are included. An order and its reviews count once for each of its sellers.
    """
    market = Marketplace.of(spark, source)
    delivered = business.is_delivered(market.rules)
    outcomes = market.orders.select(
        "order_id",
        F.lit(True).alias("is_known"),
        delivered.alias("is_delivered"),
        (delivered & business.is_late(business.delay_days(), market.rules)).alias(
            "is_late"
        ),
    ).join(market.order_scores.drop("review_rows"), "order_id", "left")
    seller_items = market.items.where(F.col("seller_id").isNotNull())
    metrics = (
        join_dimension(
            seller_items, outcomes, "order_id", "left", keys_from=market.items
        )
        .groupBy("seller_id", *outcomes.columns)
        .agg(F.count("*").alias("item_rows"), sum_cents("price").alias("cents"))
        .groupBy("seller_id")
        .agg(
            sum_or_zero("item_rows").alias("item_rows"),
            to_reais(sum_or_zero("cents")).alias("revenue"),
            F.count_if("is_known").alias("order_count"),
            F.count_if("is_delivered").alias("delivered_orders"),
            F.count_if("is_late").alias("late_orders"),
            F.try_divide(F.sum("score_sum"), F.sum("score_count")).alias("mean_score"),
        )
    )
    sellers = (
        market.sellers.select("seller_id").distinct().join(metrics, "seller_id", "left")
    )
    return sellers.na.fill(
        0, [name for name in metrics.columns if name != "mean_score"]
    )


def seller_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count sellers with a sale in each month, split into new, retained and reactivated."""
    market = Marketplace.of(spark, source)
    months = market.orders.select("order_id", month_start(PURCHASED_AT).alias("month"))
    active = (
        join_dimension(market.items, months, "order_id")
        .select("seller_id", "month")
        .dropna()
    )
    # Each window partition has one row per active month, regardless of sales volume.
    previous_month = F.lag("month").over(
        Window.partitionBy("seller_id").orderBy("month")
    )
    return (
        active.distinct()
        .withColumn("gap", calendar_months_between(previous_month, "month"))
        .groupBy(month_of("month").alias("ano_mes"))
        .agg(
            F.count("*").alias("active_sellers"),
            F.count_if(F.isnull("gap")).alias("new_sellers"),
            F.count_if(F.col("gap") == 1).alias("kept_sellers"),
            F.count_if(F.col("gap") > 1).alias("returned_sellers"),
        )
    )
