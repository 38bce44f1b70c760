"""Columns and tables derived from the cleaned data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.config import Rules
from quitanda.functions import business
from quitanda.functions.numbers import sum_cents
from quitanda.functions.text import first_matching_reason
from quitanda.functions.times import month_of
from quitanda.operators.joins import join_dimension
from quitanda.schemas import PURCHASED_AT


def with_purchase_month(orders: DataFrame) -> DataFrame:
    """Add ``ano_mes``, the month of purchase."""
    return orders.withColumn("ano_mes", month_of(PURCHASED_AT))


def with_english_category(
    products: DataFrame, translation: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``category_en``, using the last translation per category to avoid duplicate products."""
    category_lookup = translation.groupBy("product_category_name").agg(
        F.max_by("product_category_name_english", "line_no").alias("category_en")
    )
    category_en = F.coalesce("category_en", F.lit(rules.untranslated_category)).alias(
        "category_en"
    )
    return join_dimension(
        products, category_lookup, "product_category_name", "left"
    ).select(products["*"], category_en)


def with_freight_measures(items: DataFrame, rules: Rules) -> DataFrame:
    """Add ``freight_ratio`` and the high-freight flag ``frete_alto``."""
    with_ratio = items.withColumn("freight_ratio", business.freight_ratio())
    return with_ratio.withColumn(
        "frete_alto", business.is_high_freight("freight_ratio", rules)
    )


def measure_deliveries(orders: DataFrame, rules: Rules) -> DataFrame:
    """Return delivered orders with their lead time, delay and late-delivery flag."""
    delivered = orders.where(business.is_delivered(rules)).withColumns(
        {"lead_time_dias": business.lead_days(), "atraso_dias": business.delay_days()}
    )
    return delivered.withColumn(
        "entregue_atrasado", business.is_late("atraso_dias", rules)
    )


def with_review_scores(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``review_score``, one row per review. Unreviewed orders get one row with a null score."""
    scores = reviews.select("order_id", "review_score")
    return join_dimension(scores, orders, "order_id", "right").select(
        orders["*"], "review_score"
    )


def master_table(
    delivered: DataFrame, reviews: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich delivered orders with their review scores, customer state and unique customer id."""
    customer_lookup = customers.select(
        "customer_id", "customer_state", "customer_unique_id"
    )
    # Join customers first, while there is still one row per order.
    with_customers = join_dimension(delivered, customer_lookup, "customer_id", "left")
    return with_review_scores(with_customers, reviews).select(
        delivered["*"], "review_score", "customer_state", "customer_unique_id"
    )


def complaints(reviews: DataFrame, rules: Rules) -> DataFrame:
    """Filter reviews to complaints and add the complaint reason as ``motivo``."""
    reason = first_matching_reason(
        "_lowered", rules.complaint_rules, rules.unexplained_reason
    )
    return (
        reviews.where(business.is_complaint(rules))
        .withColumn("_lowered", F.lower("review_comment_message"))
        .withColumn("motivo", reason)
        .drop("_lowered")
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Aggregate ``payment_rows`` and ``paid_cents`` per order, to avoid join skew on hot orders."""
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_rows"),
            sum_cents("payment_value").alias("paid_cents"),
        )
    )


def reviews_per_order(reviews: DataFrame) -> DataFrame:
    """Aggregate ``review_rows``, ``score_count`` and ``score_sum`` per order."""
    return (
        reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("review_rows"),
            F.count("review_score").alias("score_count"),
            F.sum("review_score").alias("score_sum"),
        )
    )
