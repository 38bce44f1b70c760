"""Streaming jobs for daily order counts and overdue orders, fed by orders and their updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quitanda.config import Rules
from quitanda.functions import business
from quitanda.functions.times import day_of, elapsed_days, parse_time
from quitanda.incremental.orders import CHANGE_ORDER_COLUMNS
from quitanda.marketplace import Marketplace, Source
from quitanda.schemas import ESTIMATED_AT, ORDERS, PURCHASED_AT, UPDATES
from quitanda.session import new_temp_path
from quitanda.sources.versioned import VersionedTable
from quitanda.streaming import runtime

# Compact the order state table into a single part once it reaches this many parts.
_MAX_PARTS = 64


def start_daily_orders(
    orders: DataFrame, market: Marketplace, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains order counts by purchase date and customer state in ``folder``.

    Late-arriving orders count toward their purchase date, with no limit on lateness.
    """
    purchase_date = day_of(
        parse_time(PURCHASED_AT, market.rules.format_of(PURCHASED_AT))
    )
    states = market.customers.select(
        "customer_id", F.col("customer_state").alias("estado")
    )
    join_customer_state = runtime.make_static_join(states.dropna(), "customer_id")

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        # Aggregate before the join to reduce a hot customer key to one row per day.
        grouped = batch_df.groupBy("customer_id", purchase_date.alias("purchase_date"))
        return join_customer_state(grouped.agg(F.count("*").alias("pedidos")).dropna())

    key_ddl = "purchase_date DATE, estado STRING"
    stream = orders.select("customer_id", PURCHASED_AT)
    return runtime.accumulate_totals(
        stream, aggregate_batch, key_ddl, ["pedidos"], folder, interval
    )


def stream_daily_orders(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Process all available orders and return counts by purchase date and customer state."""
    market = Marketplace.of(spark, source)
    folder = folder or new_temp_path(spark, "daily-orders")
    runtime.await_queries(start_daily_orders(market.stream(ORDERS), market, folder))
    return runtime.read_totals(spark, folder)


def _open_state_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/order_states")


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each order, using the monotonically increasing update count."""
    return states.groupBy("order_id").agg(
        F.max_by("latest", "update_count").alias("latest"),
        F.max("update_count").alias("update_count"),
    )


def start_order_tracking(
    updates: DataFrame,
    folder: str,
    interval: str | None = None,
    most_parts: int = _MAX_PARTS,
) -> StreamingQuery:
    """Start a query that maintains each order's latest update and update count in ``folder``.

    Each micro-batch appends only the orders it changed. Updates with a null order ID are kept as
    a separate group because they also advance the change feed's event time.
    """
    state_cols = [*CHANGE_ORDER_COLUMNS, "order_status", ESTIMATED_AT]
    states = (
        runtime.pre_aggregate(updates, ["order_id", *state_cols])
        .dropDuplicates(["update_id"])
        .groupBy("order_id")
        .agg(
            F.max(F.struct(*state_cols)).alias("latest"),
            F.count("*").alias("update_count"),
        )
    )
    table = _open_state_table(updates.sparkSession, folder)
    table.create(states.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if len(table.parts) < most_parts:
            table.append(batch_df, batch_id)
        else:
            table.overwrite(
                _get_latest_states(batch_df.unionByName(table.read())), batch_id
            )

    writer = states.writeStream.outputMode("update")
    writer = writer.foreachBatch(runtime.make_idempotent_writer(table, write_batch))
    return runtime.start(updates.sparkSession, writer, f"{folder}/checkpoint", interval)


def read_tracked_orders(
    spark: SparkSession, folder: str, rules: Rules = Rules()
) -> DataFrame:
    """Return tracked orders, flagging those open and late as of the feed's latest event time.

    The flag is computed at read time because an order can become overdue without being updated.
    """
    states = _open_state_table(spark, folder).read()
    max_event_time = states.agg(F.max("latest.updated_at")).scalar()
    orders = _get_latest_states(states.where(F.col("order_id").isNotNull())).select(
        "order_id",
        "latest.order_status",
        "latest.updated_at",
        parse_time(f"latest.{ESTIMATED_AT}", rules.format_of(ESTIMATED_AT)).alias(
            "estimated_at"
        ),
        "update_count",
    )
    is_late = business.is_late(elapsed_days("estimated_at", max_event_time), rules)
    return orders.withColumn("overdue", business.is_open(rules) & is_late)


def stream_overdue_orders(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Process the change feed and return each order's current status and overdue flag."""
    market = Marketplace.of(spark, source)
    folder = folder or new_temp_path(spark, "order-tracking")
    runtime.await_queries(start_order_tracking(market.stream(UPDATES), folder))
    return read_tracked_orders(spark, folder, market.rules)
