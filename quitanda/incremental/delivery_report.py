"""Incremental, partition-level refresh of the monthly delivery report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.config import Rules
from quitanda.functions import business
from quitanda.functions.times import month_of, parse_time
from quitanda.incremental.orders import distinct_months, get_latest_changes
from quitanda.marketplace import Marketplace, Source
from quitanda.schemas import ORDER_COLUMNS, ORDERS, PURCHASED_AT, UPDATES
from quitanda.session import new_temp_path
from quitanda.sources.parquet import materialize
from quitanda.sources.versioned import VersionedTable


def deliveries_by_month(raw_orders: DataFrame, rules: Rules) -> DataFrame:
    """Count total orders, delivered orders and late deliveries by purchase month."""
    is_delivered = business.is_delivered(rules)
    is_late = is_delivered & business.is_late(business.delay_days(), rules)
    return (
        Marketplace({ORDERS: raw_orders}, rules)
        .orders.groupBy("ano_mes")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_delivered).alias("delivered_orders"),
            F.count_if(is_late).alias("late_orders"),
        )
        .where(F.col("ano_mes").isNotNull())
    )


class DeliveryReport:
    """Delivery report partitioned by month. ``refreshed`` flags months affected by changes."""

    def __init__(self, spark: SparkSession, path: str, rules: Rules = Rules()) -> None:
        self.stored = VersionedTable(spark, path)
        self._rules = rules

    def start(self, orders: DataFrame) -> None:
        """Initialize the report from the orders snapshot if it does not already exist."""
        if not self.stored.version:
            report = deliveries_by_month(orders, self._rules)
            initial_report = report.withColumn("refreshed", F.lit(False))
            self.stored.replace_parts(initial_report, F.col("ano_mes"))

    def refresh(self, orders: DataFrame, updates: DataFrame) -> list[str]:
        """Recompute the old and new purchase months of changed orders and return those months.

        ``updates`` must hold all changes since the ``orders`` snapshot. Other months are untouched.
        """
        changes = materialize(
            get_latest_changes(updates).select(*ORDER_COLUMNS), "changes"
        )
        snapshot = orders.select(*ORDER_COLUMNS)
        superseded = snapshot.join(changes, "order_id", "left_semi")
        month = month_of(parse_time(PURCHASED_AT, self._rules.format_of(PURCHASED_AT)))
        affected_months = distinct_months(superseded.unionByName(changes), month)
        # A previously refreshed month may still count an order that has since changed months.
        previously_refreshed = distinct_months(
            self.stored.read().where("refreshed"), F.col("ano_mes")
        )
        months = sorted({*affected_months, *previously_refreshed})
        if not months:
            return months
        if self._rules.format_of(PURCHASED_AT) is None:
            # Changes affect recent months; a raw string filter is pushed down to skip older data.
            snapshot = snapshot.where(F.col(PURCHASED_AT) >= months[0])
        current_orders = snapshot.join(changes, "order_id", "left_anti").unionByName(
            changes
        )
        report = deliveries_by_month(current_orders, self._rules).where(
            F.col("ano_mes").isin(months)
        )
        refreshed_report = report.withColumn(
            "refreshed", F.col("ano_mes").isin(affected_months)
        )
        self.stored.replace_parts(refreshed_report, F.col("ano_mes"), dropped=months)
        return months


def refresh_delivery_report(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Refresh the report in ``folder/delivery_report`` from the change feed and return it."""
    market = Marketplace.of(spark, source)
    path = f"{folder or new_temp_path(spark, 'refresh')}/delivery_report"
    report = DeliveryReport(spark, path, market.rules)
    report.start(market.raw[ORDERS])
    report.refresh(market.raw[ORDERS], market.raw[UPDATES])
    return report.stored.read()
