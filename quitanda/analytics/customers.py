"""Customer retention, repeat purchase and value metrics.

Customers are identified by ``customer_unique_id``, which may map to many customer records. Only
orders with a customer and a purchase timestamp are included, regardless of status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.functions import business
from quitanda.functions.numbers import percent, to_reais, sum_or_zero
from quitanda.functions.times import (
    day_of,
    elapsed_days,
    month_of,
    month_start,
    calendar_months_between,
)
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.ordering import Neighbour, SortedGroups, row_number
from quitanda.operators.quantiles import order_statistics
from quitanda.schemas import PURCHASED_AT
from quitanda.sources.parquet import materialize

CUSTOMER_KEY = "customer_unique_id"

_MAX_SCORE = 5


def purchases(market: Marketplace) -> DataFrame:
    """Return orders that have a customer and a purchase timestamp, with the customer key added."""
    return market.with_customer(
        market.orders.where(F.isnotnull(PURCHASED_AT)), CUSTOMER_KEY
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    # Each customer's set has at most one entry per calendar month, regardless of order count.
    customers = (
        purchases(Marketplace.of(spark, source))
        .groupBy(CUSTOMER_KEY)
        .agg(F.collect_set(month_start(PURCHASED_AT)).alias("months"))
    )
    cohort_activity = (
        customers.select(
            F.array_min("months").alias("cohort"), F.explode("months").alias("month")
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_people"))
    )
    # All customers are active in their cohort's first month, so the max count is the cohort size.
    cohort_size = F.max("active_people").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        month_of("cohort").alias("cohort_month"),
        calendar_months_between("cohort", "month").alias("months_since"),
        "active_people",
        cohort_size.alias("cohort_size"),
        percent("active_people", cohort_size).alias("retention_pct"),
    )


def returning_buyer_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly buyers and revenue, overall and for customers acquired in earlier months."""
    market = Marketplace.of(spark, source)
    monthly_spend = (
        purchases(market)
        .join(market.order_payments, "order_id", "left")
        .groupBy(CUSTOMER_KEY, month_start(PURCHASED_AT).alias("month"))
        .agg(sum_or_zero("paid_cents").alias("cents"))
    )
    # Each window partition has one row per active month, regardless of order count.
    is_returning = F.col("month") > F.min("month").over(
        Window.partitionBy(CUSTOMER_KEY)
    )
    returning_cents = sum_or_zero(F.when(F.col("is_returning"), F.col("cents")))
    return (
        monthly_spend.withColumn("is_returning", is_returning)
        .groupBy(month_of("month").alias("ano_mes"))
        .agg(
            F.count("*").alias("buyers"),
            F.count_if("is_returning").alias("returning_buyers"),
            to_reais(F.sum("cents")).alias("revenue"),
            to_reais(returning_cents).alias("returning_revenue"),
            percent(returning_cents, F.sum("cents")).alias("returning_pct"),
        )
    )


def repurchase_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return repeat orders with their per-customer sequence number and days since the prior one."""
    orders = purchases(Marketplace.of(spark, source)).select(
        CUSTOMER_KEY, "order_id", PURCHASED_AT
    )
    history = SortedGroups.of(
        orders, by=[CUSTOMER_KEY], order=[PURCHASED_AT, "order_id"]
    ).with_columns(
        order_number=row_number(), previous=Neighbour(["order_id", PURCHASED_AT])
    )
    repeat_orders = history.rows().where(F.col("order_number") > 1)
    return repeat_orders.select(
        "order_id",
        CUSTOMER_KEY,
        "order_number",
        F.col("previous.order_id").alias("previous_order_id"),
        elapsed_days(F.col("previous")[PURCHASED_AT], PURCHASED_AT).alias("gap_days"),
    )


def compute_rfm_metrics(market: Marketplace) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` per customer.

    Recency is relative to the latest purchase date across all customers.
    """
    customers = (
        purchases(market)
        .join(market.order_payments, "order_id", "left")
        .groupBy(CUSTOMER_KEY)
        .agg(
            day_of(F.max(PURCHASED_AT)).alias("last_day"),
            F.count("*").alias("frequency"),
            to_reais(sum_or_zero("paid_cents")).alias("monetary"),
        )
    )
    customers = materialize(customers, "buyers")
    recency = F.datediff(customers.agg(F.max("last_day")).scalar(), "last_day")
    return customers.select(
        CUSTOMER_KEY, recency.alias("recency_days"), "frequency", "monetary"
    )


def customer_rfm(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each customer recency, frequency and monetary (RFM) quintile scores from 1 to 5.

    A score is one plus the number of quintile cutoffs exceeded (with recency negated), so ties get
    the same score. Computing the twelve exact cutoffs avoids three global sorts.
    """
    rfm = compute_rfm_metrics(Marketplace.of(spark, source))
    metrics = {
        "r": -F.col("recency_days"),
        "f": F.col("frequency"),
        "m": F.col("monetary"),
    }
    cutoff_ranks = {
        f"cut_{k}": lambda count, k=k: F.ceil(count * k / _MAX_SCORE) - 1
        for k in range(1, _MAX_SCORE)
    }
    values = rfm.select(F.posexplode(F.array(*metrics.values())))
    bounds = order_statistics(values, "col", cutoff_ranks, by=["pos"])
    bounds_by_metric = F.map_from_entries(
        F.collect_list(F.struct("pos", F.struct(*cutoff_ranks)))
    )

    def score(index: int, metric: Column) -> Column:
        return sum(
            (
                (metric > F.col("bounds")[index][name]).cast("int")
                for name in cutoff_ranks
            ),
            F.lit(1),
        )

    return rfm.withColumn("bounds", bounds.agg(bounds_by_metric).scalar()).select(
        *rfm.columns,
        *(
            score(i, metric).alias(f"{name}_score")
            for i, (name, metric) in enumerate(metrics.items())
        ),
    )


def repeat_by_first_delivery(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the repeat purchase rate by whether a customer's first order was late or on time."""
    market = Marketplace.of(spark, source)
    was_late = F.when(
        business.is_delivered(market.rules),
        business.is_late(business.delay_days(), market.rules),
    )
    customers = (
        purchases(market)
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.min_by(was_late, F.struct(PURCHASED_AT, "order_id")).alias(
                "first_was_late"
            ),
            (F.max(PURCHASED_AT) > F.min(PURCHASED_AT)).alias("returned"),
        )
    )
    customer_count = F.count("*")
    returning_count = F.count_if("returned")
    return (
        customers.where(F.col("first_was_late").isNotNull())
        .groupBy(business.lateness_label("first_was_late").alias("status"))
        .agg(
            customer_count.alias("people"),
            returning_count.alias("returning_people"),
            percent(returning_count, customer_count).alias("repeat_pct"),
        )
    )
