"""Streaming jobs that maintain revenue reports from payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quitanda.functions.numbers import to_cents, sum_or_zero
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import union_by_name
from quitanda.plans import reports
from quitanda.schemas import PAYMENTS
from quitanda.session import checkpointed, new_temp_path
from quitanda.streaming import runtime


def start_payment_mix(
    payments: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains transaction counts and cents by payment type in ``folder``."""
    totals = reports.totals_by_payment_type(reports.aggregate_payment_amounts(payments))
    return runtime.publish_totals(totals, folder, interval)


def stream_payment_mix(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Process all available payments and return running totals and shares by payment type."""
    market = Marketplace.of(spark, source)
    folder = folder or new_temp_path(spark, "payment-mix")
    runtime.await_queries(start_payment_mix(market.stream(PAYMENTS), folder))
    return reports.format_payment_mix(runtime.read_totals(spark, folder))


def start_monthly_revenue(
    payments: DataFrame, market: Marketplace, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains monthly paid order counts and revenue in cents in ``folder``.

    The report covers the reporting period. The only streaming state is the set of order IDs seen,
    so an order paid across several micro-batches is counted once. Payment amounts are added to
    the stored report incrementally.
    """
    amounts = payments.select("order_id", to_cents("payment_value").alias("cents"))
    amounts = runtime.pre_aggregate(
        amounts.dropna(subset="order_id"), ["order_id"], ["cents"]
    )
    new_orders = amounts.dropDuplicates(["order_id"]).select(
        "order_id", F.lit(1).alias("pedidos")
    )
    order_months = market.orders_in_period().select("order_id", "ano_mes")
    join_order_month = runtime.make_static_join(order_months, "order_id")
    sum_cols = ("pedidos", "cents")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        order_totals = batch_df.groupBy("order_id").agg(
            *(sum_or_zero(c).alias(c) for c in sum_cols)
        )
        # Checkpoint so the state store processes the whole batch, even if the join skips its input.
        return join_order_month(checkpointed(order_totals))

    deltas = union_by_name([amounts, new_orders])
    return runtime.accumulate_totals(
        deltas, aggregate_batch, "ano_mes STRING", sum_cols, folder, interval
    )


def stream_monthly_revenue(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Process all available payments and return the monthly revenue report."""
    market = Marketplace.of(spark, source)
    folder = folder or new_temp_path(spark, "monthly-revenue")
    payments = market.stream(PAYMENTS)
    runtime.await_queries(start_monthly_revenue(payments, market, folder))
    return reports.format_monthly_revenue(runtime.read_totals(spark, folder))
