"""Review text search and complaint analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.config import COMPLAINT_RULES
from quitanda.functions.numbers import percent
from quitanda.functions.text import matches, words
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import top_k, value_counts
from quitanda.schemas import REVIEWS

# Regex matching any keyword in the logistics complaint rule.
DELIVERY_PATTERN = "|".join(COMPLAINT_RULES[-1].keywords)


def search_reviews(
    spark: SparkSession, source: Source, pattern: str = DELIVERY_PATTERN
) -> DataFrame:
    """Return reviews of any score whose message matches a case-insensitive regex."""
    reviews = Marketplace.of(spark, source).raw[REVIEWS]
    matched_reviews = reviews.where(matches("review_comment_message", pattern))
    return matched_reviews.select(
        "review_id", "order_id", "review_score", "review_comment_message"
    )


def flag_reviews(
    spark: SparkSession, source: Source, pattern: str = DELIVERY_PATTERN
) -> DataFrame:
    """Flag whether each review's message matches the pattern; null messages yield false."""
    reviews = Marketplace.of(spark, source).raw[REVIEWS]
    is_match = matches("review_comment_message", pattern).alias("is_match")
    return reviews.select("review_id", "order_id", "review_score", is_match)


def classify_complaints(spark: SparkSession, source: Source) -> DataFrame:
    """Label each complaint with the reason from the first matching keyword rule."""
    complaints = Marketplace.of(spark, source).complaints
    return complaints.select(
        "review_id", "order_id", "review_comment_message", "motivo"
    )


def complaints_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count complaints by category and reason, once per distinct category in the order."""
    market = Marketplace.of(spark, source)
    # Reduce both sides to a few rows per order to limit join fan-out.
    reason_counts = market.complaints.groupBy("order_id", "motivo").count()
    categories = (
        market.with_category(market.items).select("order_id", "category_en").distinct()
    )
    counts = (
        reason_counts.join(categories, "order_id")
        .groupBy(F.col("category_en").alias("categoria"), "motivo")
        .agg(F.sum("count").alias("qtd"))
    )
    category_total = F.sum("qtd").over(Window.partitionBy("categoria"))
    return counts.withColumn("share_pct", percent("qtd", category_total))


def unexplained_complaint_words(
    spark: SparkSession, source: Source, count: int = 100, min_length: int = 4
) -> DataFrame:
    """Rank words in unclassified complaints by document frequency to suggest new keywords."""
    market = Marketplace.of(spark, source)
    is_unexplained = F.col("motivo") == market.rules.unexplained_reason
    tokens = F.when(
        is_unexplained, F.array_distinct(words("review_comment_message", min_length))
    )
    word_counts = value_counts(
        market.complaints, F.explode(tokens), "word", "complaints"
    )
    rank = F.row_number().over(Window.orderBy(F.desc("complaints"), "word"))
    return top_k(word_counts, "complaints", "word", count).withColumn("place", rank)
