"""Streaming jobs for review ingestion, complaint counts and review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quitanda.config import Rules
from quitanda.functions import null_to_false
from quitanda.functions.business import lateness_label
from quitanda.functions.numbers import rounded_ratio
from quitanda.functions.times import day_of, parse_time
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.cleaning import fill_review_texts, parse_order_times
from quitanda.operators.enrichment import complaints, measure_deliveries
from quitanda.schemas import ORDERS, REVIEWS, SCHEMAS
from quitanda.session import new_temp_path
from quitanda.streaming import runtime


def start_review_ingest(
    reviews: DataFrame, folder: str, rules: Rules = Rules(), interval: str | None = None
) -> list[StreamingQuery]:
    """Append cleaned valid reviews to ``folder/accepted`` and invalid ones to ``quarantine``.

    A review is valid if it has an order ID and a score from 1 to 5. Valid rows that match an
    earlier row on every raw column are dropped as redeliveries. The deduplication state stores a
    SHA-256 digest of each row instead of its text.
    """
    reject_reason = F.when(F.col("order_id").isNull(), "no_order").when(
        ~null_to_false(F.col("review_score").between(1, 5)), "no_valid_score"
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct(*reviews.columns)), 256))
    valid_df = runtime.pre_aggregate(
        reviews.where(reject_reason.isNull()), reviews.columns
    )
    deduped_df = (
        valid_df.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")
    )
    outputs = {
        "accepted": fill_review_texts(deduped_df, rules),
        "quarantine": reviews.withColumn("problem", reject_reason).dropna(
            subset="problem"
        ),
    }
    return [
        runtime.start(
            reviews.sparkSession,
            df.writeStream.format("parquet").option("path", f"{folder}/{name}"),
            f"{folder}/checkpoint/{name}",
            interval,
        )
        for name, df in outputs.items()
    ]


def stream_ingest_reviews(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Ingest all available reviews and return the valid ones, cleaned and deduplicated."""
    market = Marketplace.of(spark, source)
    folder = folder or new_temp_path(spark, "review-ingest")
    reviews = market.stream(REVIEWS)
    runtime.await_queries(*start_review_ingest(reviews, folder, market.rules))
    return spark.read.schema(SCHEMAS[REVIEWS].ddl).parquet(f"{folder}/accepted")


def start_complaint_reasons(
    reviews: DataFrame, folder: str, rules: Rules = Rules(), interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains complaint counts by reason in ``folder``.

    Counts cover seven-day sliding windows, with a new window starting each midnight.
    """
    answered_at = parse_time(
        "review_answer_timestamp", rules.format_of("review_answer_timestamp")
    )
    windowed_df = (
        complaints(reviews, rules)
        .withColumn("answered", answered_at)
        .groupBy(F.window("answered", "7 days", "1 day"), "motivo")
        .agg(F.count("*").alias("qtd"))
    )
    counts = windowed_df.select(
        day_of("window.start").alias("period_start"), "motivo", "qtd"
    )
    return runtime.publish_totals(counts, folder, interval)


def stream_complaint_reasons(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Process all available reviews and count complaints by reason and seven-day sliding window."""
    market = Marketplace.of(spark, source)
    folder = folder or new_temp_path(spark, "complaint-reasons")
    reviews = market.stream(REVIEWS)
    runtime.await_queries(start_complaint_reasons(reviews, folder, market.rules))
    return runtime.read_totals(spark, folder)


def start_score_by_lateness(
    orders: DataFrame,
    reviews: DataFrame,
    folder: str,
    rules: Rules = Rules(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains score counts and sums by late or on-time status in ``folder``.

    A review can arrive any time before or after its order, so the stream-stream join keeps state
    for both sides: a lateness flag per delivery, and a score count and sum per order. Each joined
    row is added to the totals exactly once.
    """
    sum_cols = ("score_count", "score_sum")
    deliveries = measure_deliveries(parse_order_times(orders, rules), rules)
    scores = (
        reviews.select("order_id", F.lit(1), "review_score")
        .toDF("order_id", *sum_cols)
        .dropna()
    )
    joined_df = deliveries.select("order_id", "entregue_atrasado").join(
        runtime.pre_aggregate(scores, ["order_id"], sum_cols), "order_id"
    )

    def add_status(batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("status", lateness_label("entregue_atrasado"))

    return runtime.accumulate_totals(
        joined_df, add_status, "status STRING", sum_cols, folder, interval
    )


def stream_score_by_lateness(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Process all available data and return the mean score for late and on-time deliveries."""
    market = Marketplace.of(spark, source)
    folder = folder or new_temp_path(spark, "score-by-lateness")
    orders = market.stream(ORDERS)
    reviews = market.stream(REVIEWS)
    runtime.await_queries(
        start_score_by_lateness(orders, reviews, folder, market.rules)
    )
    return runtime.read_totals(spark, folder).select(
        "status",
        F.col("score_count").alias("review_count"),
        rounded_ratio("score_sum", "score_count").alias("nota_media"),
    )
