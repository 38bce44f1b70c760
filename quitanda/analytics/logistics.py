"""Delivery lead times, fulfillment bottlenecks, freight costs and delay impact on review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.functions import null_to_false
from quitanda.functions.business import is_abandoned, is_delivered
from quitanda.functions.numbers import percent, to_reais, sum_or_zero, sum_cents
from quitanda.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    elapsed_seconds,
    month_of,
    month_start,
    parse_time,
)
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import calendar_days, union_by_name
from quitanda.operators.joins import join_dimension
from quitanda.operators.quantiles import (
    contains_rank,
    interpolate,
    order_statistics,
    quantiles,
    count_preceding_rows,
)
from quitanda.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
    HANDED_OVER_AT,
    PURCHASED_AT,
)

# Maps each fulfillment stage to its start and end timestamp columns.
STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, HANDED_OVER_AT),
    "transit": (HANDED_OVER_AT, DELIVERED_AT),
}


def delivery_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the late delivery rate and mean, median and p90 lead time per customer state."""
    market = Marketplace.of(spark, source)
    lead_time = F.col("lead_time_dias")
    # Lead times are whole days with low cardinality, so a small histogram gives exact statistics.
    histogram = (
        market.with_customer(market.deliveries, "customer_state")
        .groupBy(F.col("customer_state").alias("estado"), lead_time)
        .agg(
            F.count("*").alias("orders"),
            F.count_if("entregue_atrasado").alias("late"),
            F.count(lead_time).alias("timed"),
        )
    )
    ranked = histogram.withColumns(
        {
            "before": count_preceding_rows("timed", "lead_time_dias", ["estado"]),
            "last_rank": F.sum("timed").over(Window.partitionBy("estado")) - 1,
        }
    )

    def compute_quantile(probability: float) -> Column:
        position = F.col("last_rank") * probability
        low, high = (
            F.max(F.when(contains_rank(rank, "before", "timed"), lead_time))
            for rank in (F.floor(position), F.ceil(position))
        )
        return interpolate(low, high, F.max(position))

    return ranked.groupBy("estado").agg(
        F.sum("orders").alias("delivered_orders"),
        F.sum("late").alias("late_orders"),
        percent(F.sum("late"), F.sum("orders")).alias("late_pct"),
        F.try_divide(F.sum(lead_time * F.col("timed")), F.sum("timed")).alias(
            "mean_lead_days"
        ),
        compute_quantile(0.5).alias("median_lead_days"),
        compute_quantile(0.9).alias("p90_lead_days"),
    )


def delivery_stage_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact median and p90 hours per stage and purchase month from recorded timestamps."""
    durations = Marketplace.of(spark, source).orders.select(
        month_start(PURCHASED_AT).alias("month"),
        F.posexplode(
            F.array(*(elapsed_seconds(*ts_cols) for ts_cols in STAGES.values()))
        ),
    )
    stage_stats = quantiles(
        durations, "col", {"median": 0.5, "p90": 0.9}, by=["month", "pos"]
    )
    return stage_stats.where(F.col("month").isNotNull()).select(
        month_of("month").alias("ano_mes"),
        F.get(F.lit(list(STAGES)), "pos").alias("stage"),
        F.col("value_count").alias("order_count"),
        (F.col("median") / SECONDS_PER_HOUR).alias("median_hours"),
        (F.col("p90") / SECONDS_PER_HOUR).alias("p90_hours"),
    )


def order_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count placed, approved, handed-over, delivered and abandoned orders per purchase month.

    An order has reached a step if it has that step's timestamp or has reached a later step, so
    missing timestamps do not appear as drop-offs. Abandoned orders count toward steps they reached.
    """
    market = Marketplace.of(spark, source)
    delivered = F.isnotnull(DELIVERED_AT) | is_delivered(market.rules)
    handed_over = delivered | F.isnotnull(HANDED_OVER_AT)
    monthly_counts = market.orders.groupBy("ano_mes").agg(
        F.count("*").alias("placed"),
        F.count_if(handed_over | F.isnotnull(APPROVED_AT)).alias("approved"),
        F.count_if(handed_over).alias("handed_over"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(is_abandoned(market.rules)).alias("abandoned"),
    )
    return monthly_counts.where(F.col("ano_mes").isNotNull())


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count open orders, and the overdue subset, at the end of each day.

    Each order contributes +1 on the day it enters a state and -1 on the day it exits. The backlog
    is the running sum of these deltas, which avoids exploding orders into one row per open day.
    """
    market = Marketplace.of(spark, source)
    first_day = market.rules.first_day
    last_day = market.rules.last_day
    intervals = (
        market.orders.where(~is_abandoned(market.rules))
        .groupBy(
            day_of(PURCHASED_AT).alias("bought"),
            day_of(ESTIMATED_AT).alias("due"),
            day_of(DELIVERED_AT).alias("closed"),
            null_to_false(is_delivered(market.rules)).alias("is_delivered"),
        )
        .count()
    )
    purchased = F.col("bought")
    due = F.col("due")
    closed = F.col("closed")
    # Exclude delivered orders with no delivery timestamp, since their close date is unknown.
    is_valid = purchased.isNotNull() & (closed.isNotNull() | ~F.col("is_delivered"))
    starts = {
        "open": purchased,
        "overdue": F.when(due.isNotNull(), F.greatest(purchased, due)),
    }

    def build_delta(kind: str, day: Column, delta: Column) -> Column:
        has_duration = (
            is_valid
            & starts[kind].isNotNull()
            & (closed.isNull() | (closed > starts[kind]))
        )
        # Deltas before the reporting period are applied on its first day.
        effective_date = F.when(
            has_duration & (day <= last_day), F.greatest(day, F.lit(first_day))
        )
        return F.struct(
            effective_date.alias("backlog_date"),
            F.lit(kind).alias("kind"),
            delta.alias("orders"),
        )

    entries = [
        build_delta(kind, start, F.col("count")) for kind, start in starts.items()
    ]
    exits = [build_delta(kind, closed, -F.col("count")) for kind in starts]
    deltas = intervals.select(F.inline(F.array(*entries, *exits))).dropna(
        subset="backlog_date"
    )
    daily_deltas = (
        union_by_name(
            [deltas, calendar_days(spark, first_day, last_day, "backlog_date")]
        )
        .groupBy("backlog_date")
        .agg(
            *(
                sum_or_zero(F.when(F.col("kind") == k, F.col("orders"))).alias(k)
                for k in starts
            )
        )
    )
    # The unpartitioned window has only one row per day of the reporting period.
    date_window = Window.orderBy("backlog_date")
    return daily_deltas.select(
        "backlog_date",
        *(F.sum(kind).over(date_window).alias(f"{kind}_orders") for kind in starts),
    )


def late_delivery_causes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the late delivery count and mean delay by month and cause.

    The ``cause`` is the seller if the order reached the carrier after the latest shipping deadline
    of its items, the carrier if that deadline was met, and unknown if either timestamp is missing.
    """
    market = Marketplace.of(spark, source)
    deadline = F.max(
        parse_time("shipping_limit_date", market.rules.format_of("shipping_limit_date"))
    )
    deadlines = market.items.groupBy("order_id").agg(deadline.alias("limit"))
    shipped_late = F.col(HANDED_OVER_AT) > F.col("limit")
    cause = (
        F.when(shipped_late, "seller")
        .when(~shipped_late, "carrier")
        .otherwise("unknown")
    )
    return (
        market.deliveries.where(F.col("entregue_atrasado") & F.isnotnull("ano_mes"))
        .join(deadlines, "order_id", "left")
        .groupBy("ano_mes", cause.alias("cause"))
        .agg(
            F.count("*").alias("late_orders"),
            F.avg("atraso_dias").alias("mean_delay_days"),
        )
    )


def estimate_margins(
    spark: SparkSession, source: Source, on_time_pct: int = 95
) -> DataFrame:
    """Compute the days to add to each state's delivery estimates to meet ``on_time_pct``.

    A negative ``extra_days`` means that the state's customers could be promised an earlier date.
    """
    market = Marketplace.of(spark, source)
    deliveries = market.with_customer(market.deliveries, "customer_state")
    ranks = {"delay": lambda count: F.ceil(count * on_time_pct / 100) - 1}
    return order_statistics(
        deliveries, "atraso_dias", ranks, by=["customer_state"]
    ).select(
        F.col("customer_state").alias("estado"),
        F.col("value_count").alias("delivered_orders"),
        (F.col("delay") - market.rules.grace_days).alias("extra_days"),
    )


def freight_by_route(spark: SparkSession, source: Source) -> DataFrame:
    """Compute freight cost and the high-freight item share by seller state and customer state."""
    market = Marketplace.of(spark, source)
    origins = market.sellers.select("seller_id", "seller_state").dropna().distinct()
    destinations = market.with_customer(market.orders, "customer_state")
    items_with_origin = join_dimension(market.items, origins, "seller_id")
    freight = to_reais(sum_cents("freight_value"))
    return (
        join_dimension(
            items_with_origin, destinations, "order_id", keys_from=market.items
        )
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("item_rows"),
            to_reais(sum_cents("price")).alias("revenue"),
            freight.alias("freight"),
            F.try_divide(freight, F.count("freight_value")).alias("mean_freight"),
            percent(F.count_if("frete_alto"), F.count("*")).alias("high_freight_pct"),
        )
    )


def delay_score_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation and regression slope of review score against delay days."""
    market = Marketplace.of(spark, source)
    scores = market.reviews.where(F.col("review_score").isNotNull())
    pairs = join_dimension(
        scores, market.deliveries.select("order_id", "atraso_dias"), "order_id"
    )
    delay = F.col("atraso_dias")
    score = F.when(delay.isNotNull(), F.col("review_score"))
    delay_varies = F.min(delay) < F.max(delay)
    score_varies = F.min(score) < F.max(score)
    covariance = F.covar_pop(delay, score)
    stddev_product = F.sqrt(F.var_pop(delay) * F.var_pop(score))
    return pairs.agg(
        F.count(score).alias("pair_count"),
        F.when(delay_varies & score_varies, covariance / stddev_product).alias(
            "correlation"
        ),
        F.when(delay_varies, covariance / F.var_pop(delay)).alias("score_per_day"),
    )
