"""Revenue metrics by time, region and payment type, plus receivables schedules."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.functions.business import is_card_payment, is_long_receivable
from quitanda.functions.numbers import (
    percent,
    to_cents,
    to_reais,
    sum_or_zero,
    sum_cents,
)
from quitanda.functions.times import day_of, month_of, month_start
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import calendar_days, union_by_name
from quitanda.operators.joins import join_dimension
from quitanda.schemas import PURCHASED_AT
from quitanda.session import new_temp_path
from quitanda.sources.parquet import materialize, store


def _totals_per_order(*dfs: DataFrame) -> DataFrame:
    """Sum the measures of several DataFrames by order ID in one shuffle, defaulting to 0."""
    combined = union_by_name(dfs).where(F.col("order_id").isNotNull())
    measures = [name for name in combined.columns if name != "order_id"]
    return combined.groupBy("order_id").agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )


def _item_amounts(market: Marketplace) -> DataFrame:
    return market.items.select(
        "order_id",
        F.lit(1).alias("item_rows"),
        to_cents("price").alias("price_cents"),
        to_cents("freight_value").alias("freight_cents"),
    )


def _payment_amounts(market: Marketplace) -> DataFrame:
    return market.payments.select(
        "order_id",
        F.lit(1).alias("payment_rows"),
        to_cents("payment_value").alias("paid_cents"),
    )


def order_facts(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write a fact table with one row per order to ``folder/order_facts`` and read it back.

    Items, payments and reviews are aggregated per order before the join to avoid fan-out.
    The table is partitioned by purchase month and overwritten on each run.
    """
    market = Marketplace.of(spark, source)
    scores = market.reviews.select(
        "order_id",
        F.lit(1).alias("review_rows"),
        F.isnotnull("review_score").cast("int").alias("score_count"),
        F.col("review_score").alias("score_sum"),
    )
    totals = _totals_per_order(_item_amounts(market), _payment_amounts(market), scores)
    orders = market.with_state(market.orders).join(totals, "order_id", "left")
    facts = orders.na.fill(0, totals.columns).select(
        "order_id",
        "ano_mes",
        "order_status",
        "customer_state",
        "item_rows",
        to_reais("price_cents").alias("item_value"),
        to_reais("freight_cents").alias("freight_value"),
        "payment_rows",
        to_reais("paid_cents").alias("payment_value"),
        "review_rows",
        F.try_divide("score_sum", "score_count").alias("mean_score"),
    )
    path = f"{folder or new_temp_path(spark, 'facts')}/order_facts"
    # Rebalance to avoid small files while still splitting skewed months across tasks.
    stored_facts = store(
        facts.hint("rebalance", "ano_mes"), path, "order facts", partition_by="ano_mes"
    )
    return stored_facts.select(facts.columns)


def revenue_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of payments, distinct orders and revenue by month, state and payment type.

    Rolled-up dimensions are null. ``rolled_up`` is the grouping ID bitmask (month = 4, state = 2,
    payment type = 1), which distinguishes a subtotal from a group with a null key.
    """
    market = Marketplace.of(spark, source)
    orders = market.with_state(market.orders).withColumnRenamed(
        "customer_state", "estado"
    )
    dimensions = ["ano_mes", "estado", "payment_type"]
    order_type_totals = (
        join_dimension(market.payments, orders, "order_id")
        .groupBy("order_id", *dimensions)
        .agg(
            F.count("*").alias("payment_rows"),
            sum_cents("payment_value").alias("cents"),
        )
    )
    # An order has one month and state, so it only repeats across its few payment types. Flagging one
    # row per order turns distinct counts into sums, so the cube expands only pre-aggregated rows.
    type_rank = F.row_number().over(
        Window.partitionBy("order_id").orderBy("payment_type")
    )
    pre_aggregated = (
        order_type_totals.withColumn("is_first_type", type_rank == 1)
        .groupBy(dimensions)
        .agg(
            F.sum("payment_rows").alias("payment_rows"),
            F.count("*").alias("orders_of_type"),
            F.count_if("is_first_type").alias("orders"),
            F.sum("cents").alias("cents"),
        )
    )
    orders = F.when(F.grouping("payment_type") == 1, F.sum("orders"))
    cube = pre_aggregated.cube(dimensions).agg(
        F.sum("payment_rows").alias("payment_rows"),
        orders.otherwise(F.sum("orders_of_type")).alias("pedidos"),
        to_reais(F.sum("cents")).alias("receita"),
        F.grouping_id().cast("int").alias("rolled_up"),
    )
    return cube.select("rolled_up", *cube.columns[:-1])


def monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly revenue by state, with month-over-month and year-over-year growth."""
    market = Marketplace.of(spark, source)
    revenue_history = (
        market.with_customer(market.orders, "customer_state")
        .join(market.order_payments, "order_id")
        .groupBy(
            F.col("customer_state").alias("estado"),
            month_start(PURCHASED_AT).alias("month"),
        )
        .agg(F.sum("paid_cents").alias("cents"))
        .where(F.col("month").isNotNull())
        .groupBy("estado")
        # The map is bounded to one entry per calendar month.
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "cents"))).alias(
                "by_month"
            )
        )
    )
    start_date = F.lit(market.rules.first_day)
    end_date = F.lit(market.rules.last_day)
    months = F.explode(F.sequence(start_date, end_date, F.expr("INTERVAL 1 MONTH")))

    def lag_cents(months_ago: int) -> Column:
        return F.coalesce(
            F.col("by_month")[F.add_months("month", -months_ago)], F.lit(0)
        )

    return revenue_history.withColumn("month", months).select(
        "estado",
        month_of("month").alias("ano_mes"),
        to_reais(lag_cents(0)).alias("receita"),
        percent(lag_cents(0) - lag_cents(1), lag_cents(1)).alias("month_growth_pct"),
        percent(lag_cents(0) - lag_cents(12), lag_cents(12)).alias("year_growth_pct"),
    )


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily paid orders and revenue, with a 7-day moving average and a running total."""
    market = Marketplace.of(spark, source)
    start_date = market.rules.first_day
    end_date = market.rules.last_day
    window_days = 7
    lookback_start = start_date - timedelta(days=window_days - 1)
    paid_orders = (
        market.orders_between(lookback_start, end_date)
        .join(market.order_payments, "order_id")
        .select(day_of(PURCHASED_AT).alias("purchase_date"), "paid_cents")
    )
    daily_totals = (
        union_by_name(
            [
                paid_orders,
                calendar_days(spark, lookback_start, end_date, "purchase_date"),
            ]
        )
        .groupBy("purchase_date")
        .agg(
            F.count("paid_cents").alias("pedidos"),
            sum_or_zero("paid_cents").alias("cents"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("purchase_date")
    in_period = F.col("purchase_date") >= start_date
    rolling_sum = F.sum("cents").over(date_window.rowsBetween(1 - window_days, 0))
    running_total = F.sum(F.when(in_period, F.col("cents"))).over(date_window)
    return daily_totals.select(
        "purchase_date",
        "pedidos",
        to_reais("cents").alias("receita"),
        (to_reais(rolling_sum) / window_days).alias("receita_7d_mean"),
        to_reais(running_total).alias("receita_to_date"),
    ).where(in_period)


def receivables_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Compute card receivables by due month, with the first instalment a month after purchase."""
    market = Marketplace.of(spark, source)
    card_payments = market.payments.where(
        is_card_payment(market.rules) & F.isnotnull("payment_value")
    )
    num_instalments = F.greatest("payment_installments", F.lit(1)).alias("length")
    # Aggregate before exploding: payments with the same month and term share a schedule.
    instalment_plans = (
        join_dimension(
            card_payments, market.orders.select("order_id", PURCHASED_AT), "order_id"
        )
        .groupBy(month_start(PURCHASED_AT).alias("month"), num_instalments)
        .agg(F.count("*").alias("payments"), sum_cents("payment_value").alias("cents"))
        .where(F.col("month").isNotNull())
    )
    instalment_amount = to_reais("cents") / F.col("length")
    is_long_term = F.col("length") >= market.rules.long_instalments
    return (
        instalment_plans.withColumn("number", F.explode(F.sequence(F.lit(1), "length")))
        .groupBy(month_of(F.add_months("month", F.col("number"))).alias("due_month"))
        .agg(
            F.sum("payments").alias("instalments"),
            F.sum(instalment_amount).alias("amount_due"),
            sum_or_zero(F.when(is_long_term, instalment_amount)).alias(
                "long_amount_due"
            ),
        )
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose payments do not match item prices plus freight to the cent."""
    market = Marketplace.of(spark, source)
    paid = F.col("paid_cents")
    billed = F.col("price_cents") + F.col("freight_cents")
    issue = (
        F.when(F.col("payment_rows") == 0, "no_payment")
        .when(F.col("item_rows") == 0, "no_items")
        .when(paid > billed, "overpaid")
        .when(paid < billed, "underpaid")
    )
    balances = _totals_per_order(
        _payment_amounts(market), _item_amounts(market)
    ).select(
        "order_id",
        to_reais(paid).alias("paid"),
        to_reais(billed).alias("billed"),
        to_reais(paid - billed).alias("difference"),
        issue.alias("issue"),
    )
    return balances.where(F.col("issue").isNotNull())


def allocate_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate total payments and long receivables to sellers and categories.

    An order's payments are prorated across its items by price plus freight, or split equally if no
    weight is positive. Payments without items go to a null seller and category to preserve totals.
    """
    market = Marketplace.of(spark, source)
    long_receivable = F.when(is_long_receivable(market.rules), F.col("payment_value"))
    payments = market.payments.select(
        "order_id",
        to_cents("payment_value").alias("paid"),
        to_cents(long_receivable).alias("long_paid"),
    )
    price, freight = (
        F.coalesce(to_cents(name), F.lit(0)) for name in ("price", "freight_value")
    )
    items = market.items.where(F.col("order_id").isNotNull())
    items = items.withColumn("weight", F.greatest(price + freight, F.lit(0)))
    # Combine each order's payments and weights in one aggregation to avoid a many-to-many join.
    orders = (
        union_by_name([payments, items.select("order_id", "weight")])
        .groupBy("order_id")
        .agg(
            sum_or_zero("paid").alias("paid"),
            sum_or_zero("long_paid").alias("long_paid"),
            F.sum("weight").alias("order_weight"),
            F.count("weight").alias("items"),
            F.bool_or(F.isnull("weight")).alias("has_payment"),
        )
    )
    orders = materialize(orders.where("has_payment"), "paid-orders")

    items = join_dimension(
        items, market.categories, "product_id", "left", keys_from=market.items
    )
    share = F.coalesce(F.try_divide("weight", "order_weight"), 1 / F.col("items"))
    item_shares = join_dimension(
        items, orders, "order_id", keys_from=market.items
    ).withColumn("share", share)
    unmatched = orders.where(F.col("items") == 0).withColumn("share", F.lit(1.0))
    amounts = [
        to_reais(F.sum(F.col(c) * F.col("share"))).alias(c)
        for c in ("paid", "long_paid")
    ]
    group_keys = "seller_id", F.col("category_en").alias("categoria")
    return union_by_name([item_shares, unmatched]).groupBy(*group_keys).agg(*amounts)
