"""Data quality stage: clean orders, reviews and products, and audit the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.functions.business import is_missing_approval
from quitanda.functions.numbers import sum_or_zero
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import combine_aggregates, union_by_name
from quitanda.operators.profiling import count_nulls_by_column, count_nulls_in_row
from quitanda.schemas import APPROVED_AT, ORDERS, PRODUCTS, REVIEWS
from quitanda.sources.parquet import store_tables


def clean_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return all orders with parsed timestamps, imputing missing approvals for delivered orders."""
    return Marketplace.of(spark, source).repaired_orders.drop("ano_mes")


def clean_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return all reviews, with null titles and messages replaced by placeholders."""
    return Marketplace.of(spark, source).reviews


def clean_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return all products, with a placeholder for null categories and medians for null measures."""
    return Marketplace.of(spark, source).products


def cleaned_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Return the cleaned orders, reviews and products, keyed by raw table name."""
    market = Marketplace.of(spark, source)
    return {
        ORDERS: clean_orders(spark, market),
        REVIEWS: clean_reviews(spark, market),
        PRODUCTS: clean_products(spark, market),
    }


def clean_dataset(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Clean the tables and return each column's before/after null counts and imputed median.

    If ``folder`` is set, the cleaned tables are written there and counted from the written data.
    """
    market = Marketplace.of(spark, source)
    cleaned = cleaned_tables(spark, market)
    if folder is not None:
        cleaned = store_tables(spark, cleaned, folder, "cleaning")

    def with_table_name(name: str, df: DataFrame) -> DataFrame:
        return df.withColumn("table_name", F.lit(name))

    before = union_by_name(
        with_table_name(name, count_nulls_by_column(market.raw[name]))
        for name in cleaned
    )
    after = union_by_name(
        with_table_name(name, count_nulls_by_column(df)) for name, df in cleaned.items()
    )
    median_lag = market.approval_lag.select(
        F.col("median_lag_hours").alias(APPROVED_AT)
    )
    medians = [
        with_table_name(
            name, fill_values.unpivot([], None, "column_name", "fill_median")
        )
        for name, fill_values in {
            ORDERS: median_lag,
            PRODUCTS: market.product_medians,
        }.items()
    ]
    metric_dfs = [
        before.drop("row_count").withColumnRenamed("null_count", "nulls_before"),
        after.withColumnRenamed("null_count", "nulls_after"),
        *medians,
    ]
    metric_columns = ("row_count", "nulls_before", "nulls_after", "fill_median")
    return (
        union_by_name(metric_dfs)
        .groupBy("table_name", "column_name")
        .agg(*(F.max(name).alias(name) for name in metric_columns))
    )


def median_approval_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Return the median payment approval lag and the number of orders that need imputation."""
    market = Marketplace.of(spark, source)
    missing_count = F.count_if(is_missing_approval(market.rules)).alias(
        "orders_to_repair"
    )
    return combine_aggregates(market.approval_lag, market.orders.agg(missing_count))


def null_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls filled by cleaning, and those remaining, in reviews and products."""
    market = Marketplace.of(spark, source)
    null_counts = [
        df.agg(
            F.lit(name).alias("table_name"),
            sum_or_zero(count_nulls_in_row(df)).alias(metric),
        )
        for name, cleaned in {
            REVIEWS: market.reviews,
            PRODUCTS: market.products,
        }.items()
        for metric, df in {
            "nulls_before": market.raw[name],
            "nulls_after": cleaned,
        }.items()
    ]
    return (
        union_by_name(null_counts)
        .groupBy("table_name")
        .agg(
            F.max("nulls_before").alias("nulls_before"),
            F.max("nulls_after").alias("nulls_after"),
        )
        .withColumn("nulls_filled", F.col("nulls_before") - F.col("nulls_after"))
    )
