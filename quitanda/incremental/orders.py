"""Order table upserts and order status history.

Each change contains the full order record. Changes are ordered by ``updated_at``, with
``update_id`` as the tiebreaker, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.config import Rules
from quitanda.functions.times import month_of, parse_time
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.ordering import Neighbour, SortedGroups, Sum, row_number
from quitanda.schemas import ORDER_COLUMNS, ORDERS, PURCHASED_AT, UPDATES
from quitanda.session import new_temp_path
from quitanda.sources.parquet import materialize
from quitanda.sources.versioned import VersionedTable

CHANGE_ORDER_COLUMNS = ("updated_at", "update_id")

_UNDATED_PARTITION = "undated"


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change for each order, ignoring changes with a null order ID."""
    record = F.struct(*ORDER_COLUMNS[1:], *CHANGE_ORDER_COLUMNS)
    return (
        updates.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max_by(record, F.struct(*CHANGE_ORDER_COLUMNS)).alias("latest"))
        .select("order_id", "latest.*")
    )


class OrderTable:
    """Raw orders partitioned by purchase month, tracking the last change applied to each.

    A merge rewrites only the affected partitions and commits atomically. Merges are idempotent, so
    batches may be out of order, duplicated or retried after a failure.
    """

    def __init__(self, spark: SparkSession, path: str, rules: Rules = Rules()) -> None:
        self.stored = VersionedTable(spark, path)
        self._rules = rules

    def start(self, orders: DataFrame) -> None:
        """Load the initial snapshot unless the table exists. Any change supersedes these rows."""
        if not self.stored.version:
            snapshot = orders.select(
                *ORDER_COLUMNS,
                F.lit(None).cast("timestamp_ntz").alias("updated_at"),
                F.lit(None).cast("long").alias("update_id"),
            )
            self.stored.replace_parts(snapshot, self._month())

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of changes, updating existing orders only if the change is newer."""
        latest_changes = get_latest_changes(updates)
        # Filter to the batch's order IDs first so Spark can broadcast a small batch.
        existing = self.stored.read().join(
            latest_changes.select("order_id"), "order_id", "left_semi"
        )
        existing = existing.select(
            "order_id",
            F.struct(*CHANGE_ORDER_COLUMNS).alias("stored_change"),
            F.col(PURCHASED_AT).alias("stored_purchase"),
        )
        # For snapshot rows, stored_change is a struct of nulls, which sorts before any real change.
        is_new = F.col("stored_change").isNull()
        upserts = (
            latest_changes.join(existing, "order_id", "left")
            .where(is_new | (F.struct(*CHANGE_ORDER_COLUMNS) > F.col("stored_change")))
            .withColumn("old_month", F.when(~is_new, self._month("stored_purchase")))
            .drop("stored_change", "stored_purchase")
        )
        upserts = materialize(upserts, "changes")
        # A corrected purchase timestamp can change an order's partition, so rewrite the old one too.
        months = distinct_months(upserts, self._month(), F.col("old_month"))
        if months:
            unchanged = self.stored.read(months).join(upserts, "order_id", "left_anti")
            merged = unchanged.unionByName(upserts.drop("old_month"))
            self.stored.replace_parts(merged, self._month(), dropped=months)

    def read(self) -> DataFrame:
        """Return the current orders with the eight raw columns."""
        return self.stored.read().select(*ORDER_COLUMNS)

    def _month(self, purchase_col: str = PURCHASED_AT) -> Column:
        month = month_of(parse_time(purchase_col, self._rules.format_of(PURCHASED_AT)))
        return F.coalesce(month, F.lit(_UNDATED_PARTITION))


def distinct_months(df: DataFrame, *month_cols: Column) -> list[str]:
    """Collect the sorted distinct months. The result grows with the date range, not row count."""
    rows = (
        df.select(F.explode(F.array(*month_cols)).alias("month"))
        .dropna()
        .distinct()
        .collect()
    )
    return sorted(row.month for row in rows)


def split_into_batches(updates: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split changes into at most ``max_batches`` batches in arrival (``update_id``) order."""
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    step = (max_id - min_id) // max_batches + 1
    return [
        updates.where(F.col("update_id").between(start, min(start + step - 1, max_id)))
        for start in range(min_id, max_id + 1, step)
    ]


def upsert_orders(
    spark: SparkSession, source: Source, folder: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the change feed into the table in ``folder/orders`` and return the current orders."""
    market = Marketplace.of(spark, source)
    table = OrderTable(
        spark, f"{folder or new_temp_path(spark, 'upsert')}/orders", market.rules
    )
    table.start(market.raw[ORDERS])
    for batch in split_into_batches(market.raw[UPDATES], batches):
        table.merge(batch)
    return table.read()


def order_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of order statuses. The current row has a null ``valid_to``."""
    updates = (
        Marketplace.of(spark, source).raw[UPDATES].where(F.col("order_id").isNotNull())
    )
    updates = updates.select(
        "order_id", "order_status", *CHANGE_ORDER_COLUMNS
    ).distinct()
    numbered_updates = SortedGroups.of(
        updates, by=["order_id"], order=CHANGE_ORDER_COLUMNS
    ).with_columns(
        number=row_number(),
        updates=Sum(F.lit(1), "group"),
        previous=Neighbour(["order_status"]),
    )
    is_same_status = F.col("previous.order_status").eqNullSafe(F.col("order_status"))
    periods = numbered_updates.where(
        (F.col("number") == 1) | ~is_same_status
    ).with_columns(
        period_no=row_number(), following=Neighbour(["updated_at", "number"], "next")
    )
    end_row_number = F.coalesce("following.number", F.col("updates") + 1)
    return periods.rows().select(
        "order_id",
        F.col("period_no").cast("int"),
        "order_status",
        F.col("updated_at").alias("valid_from"),
        F.col("following.updated_at").alias("valid_to"),
        (end_row_number - F.col("number")).alias("update_count"),
    )
