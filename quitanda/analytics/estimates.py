"""Approximate metrics from bounded-size sketches, for when exact aggregation is too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.analytics.customers import CUSTOMER_KEY, purchases
from quitanda.functions.numbers import to_reais, sum_or_zero, sum_cents
from quitanda.functions.times import elapsed_hours, month_of, month_start
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import combine_aggregates, union_by_name
from quitanda.schemas import APPROVED_AT, PRODUCT_MEASURES, PRODUCTS, PURCHASED_AT
from quitanda.session import get_shuffle_partitions, new_temp_path
from quitanda.sources.parquet import store

# 2^14 HyperLogLog registers: about 8 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# A scan may have a million tasks, so pre-merge sketches into this many groups before the final merge.
_MERGE_GROUPS = 512


def _sketch(column: str) -> Column:
    # Add a prefix so empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.concat(F.lit("#"), column), _REGISTER_BITS)


def _partial_sketches(df: DataFrame, sketch: Column) -> DataFrame:
    """Aggregate partitions into a bounded number of groups, each with a sketch and a row count."""
    groups = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    return groups.agg(sketch.alias("sketch"), F.count("*").alias("rows"))


def _estimate_distinct_count(df: DataFrame, column: str, output_col: str) -> DataFrame:
    sketches = _partial_sketches(df, _sketch(column))
    return sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(output_col)
    )


def approx_gmv_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact total GMV with an approximate median order value and distinct counts."""
    market = Marketplace.of(spark, source)
    totals = market.payments.groupBy("order_id").agg(
        sum_cents("payment_value").alias("cents")
    )
    order_cents = F.when(F.col("order_id").isNotNull(), F.col("cents"))
    payment_metrics = totals.agg(
        to_reais(sum_or_zero("cents")).alias("gmv_total"),
        to_reais(F.percentile_approx(order_cents, 0.5, _QUANTILE_ACCURACY)).alias(
            "median_ticket"
        ),
    )
    return combine_aggregates(
        payment_metrics,
        _estimate_distinct_count(market.orders, "order_id", "total_pedidos"),
        _estimate_distinct_count(market.customers, CUSTOMER_KEY, "total_clientes"),
        _estimate_distinct_count(market.sellers, "seller_id", "total_vendedores"),
    )


def approx_fill_medians(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the eight medians used for imputation, in a single pass over each table."""
    market = Marketplace.of(spark, source)

    def estimate_medians(df: DataFrame) -> DataFrame:
        summaries = [
            F.struct(
                F.lit(name).alias("measure"),
                F.count(name).alias("value_count"),
                (F.count("*") - F.count(name)).alias("null_count"),
                F.percentile_approx(name, 0.5, _QUANTILE_ACCURACY).alias(
                    "approx_median"
                ),
            )
            for name in df.columns
        ]
        # These sketches cannot be merged in stages, so coalesce to limit the number of tasks.
        df = df.coalesce(
            max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        )
        return df.agg(F.array(*summaries).alias("measures")).select(
            F.inline("measures")
        )

    lag = elapsed_hours(PURCHASED_AT, APPROVED_AT).alias("approval_lag_hours")
    measures = market.raw[PRODUCTS].select(*PRODUCT_MEASURES)
    return union_by_name(
        [estimate_medians(measures), estimate_medians(market.orders.select(lag))]
    )


def approx_lead_time_quantiles(
    spark: SparkSession, source: Source, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate lead time percentiles per customer state."""
    market = Marketplace.of(spark, source)
    probabilities = [percentile / 100 for percentile in percentiles]
    state_stats = (
        market.with_customer(market.deliveries, "customer_state")
        .groupBy(F.col("customer_state").alias("estado"))
        .agg(
            F.count("lead_time_dias").alias("order_count"),
            F.percentile_approx(
                "lead_time_dias", probabilities, _QUANTILE_ACCURACY
            ).alias("days"),
        )
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "days"))
    result = state_stats.select(
        "estado", "order_count", estimates.alias("percentile", "lead_days")
    )
    return result.select("estado", "percentile", "order_count", "lead_days")


def monthly_buyer_sketches(market: Marketplace) -> DataFrame:
    """Return the ``order_count`` and an HLL sketch of ``buyers`` per purchase ``month``."""
    return (
        purchases(market)
        .groupBy(month_start(PURCHASED_AT).alias("month"))
        .agg(F.count("*").alias("order_count"), _sketch(CUSTOMER_KEY).alias("buyers"))
    )


def estimate_active_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, rolling 3-month and cumulative distinct buyers from monthly sketches."""
    # The unpartitioned window has only one row per month.
    month_window = Window.orderBy(F.year("month") * 12 + F.month("month"))

    def estimate_buyers(frame_start: int) -> Column:
        frame = month_window.rangeBetween(frame_start, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("buyers").over(frame))

    return sketches.select(
        month_of("month").alias("ano_mes"),
        "order_count",
        estimate_buyers(Window.currentRow).alias("people_month"),
        estimate_buyers(-2).alias("people_3_months"),
        estimate_buyers(Window.unboundedPreceding).alias("people_to_date"),
    )


def approx_active_customers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches to ``output_dir/buyer_sketches`` and estimate buyers from them."""
    path = f"{output_dir or new_temp_path(spark, 'sketches')}/buyer_sketches"
    sketches = monthly_buyer_sketches(Marketplace.of(spark, source))
    return estimate_active_buyers(store(sketches, path, "buyer sketch"))


def approx_best_selling_products(
    spark: SparkSession, source: Source, inverse_support: int = 1000
) -> DataFrame:
    """Estimate unit counts for products with at least ``1 / inverse_support`` of all units sold.

    Each task builds a frequent-items sketch, so no product ids are shuffled. The sketch only
    overestimates, by less than a fifth of the threshold, so there are no false negatives.
    """
    items = Marketplace.of(spark, source).items.where(F.col("product_id").isNotNull())
    # The sketch error is at most 2.625 / max_tracked of total units. Fewer than
    # 1.25 * inverse_support products can then reach the threshold, so top_k covers all of them.
    max_tracked = 16 * inverse_support
    top_k = math.ceil(1.25 * inverse_support)
    sketch_agg = F.call_function(
        "approx_top_k_accumulate", F.col("product_id"), F.lit(max_tracked)
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    # Spark cannot combine zero sketches; grouping by a constant avoids that on empty input.
    grouped = _partial_sketches(items, sketch_agg).groupBy(F.lit("all"))
    merged = grouped.agg(top_items.alias("top"), F.sum("rows").alias("total_units"))
    products = merged.select(
        F.inline("top").alias("product_id", "estimated_units"), "total_units"
    )
    return products.where(
        F.col("estimated_units") * inverse_support >= F.col("total_units")
    )
