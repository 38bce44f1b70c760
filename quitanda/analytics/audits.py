"""Data quality checks on the raw tables that explain why rows are excluded from reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda import schemas
from quitanda.config import Rules
from quitanda.functions import any_of, named
from quitanda.functions.business import is_abandoned, is_delivered
from quitanda.functions.numbers import (
    percent,
    to_cents,
    to_reais,
    sum_or_zero,
    sum_cents,
)
from quitanda.functions.times import parse_time
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import grand_total, union_by_name
from quitanda.operators.profiling import audit_foreign_keys
from quitanda.schemas import DELIVERED_AT, ORDER_STEPS, ORDER_TIMES, PURCHASED_AT
from quitanda.session import new_temp_path
from quitanda.sources.parquet import store

# Maps each key column to its parent table and the child tables that reference it.
FOREIGN_KEYS = {
    "order_id": (schemas.ORDERS, (schemas.PAYMENTS, schemas.REVIEWS, schemas.ITEMS)),
    "customer_id": (schemas.CUSTOMERS, (schemas.ORDERS,)),
    "product_id": (schemas.PRODUCTS, (schemas.ITEMS,)),
    "seller_id": (schemas.SELLERS, (schemas.ITEMS,)),
    "product_category_name": (schemas.TRANSLATION, (schemas.PRODUCTS,)),
}

# Categorical code columns, by table.
CODE_COLUMNS = {
    schemas.ORDERS: ("order_status",),
    schemas.PAYMENTS: ("payment_type",),
    schemas.CUSTOMERS: ("customer_state", "customer_city"),
    schemas.SELLERS: ("seller_state", "seller_city"),
    schemas.PRODUCTS: ("product_category_name",),
}

# The column that the reports sum as revenue, by table.
AMOUNT_COLUMNS = {schemas.PAYMENTS: "payment_value", schemas.ITEMS: "price"}


def foreign_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report null keys, orphaned rows and unreferenced parent keys for each foreign key."""
    raw = Marketplace.of(spark, source).raw
    return union_by_name(
        audit_foreign_keys(raw[parent], {child: raw[child] for child in children}, key)
        for key, (parent, children) in FOREIGN_KEYS.items()
    )


def code_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find codes that differ from their most frequent spelling only in case or surrounding spaces.

    Reports match codes exactly, so each variant creates an extra row or fails to match a filter.
    """
    raw = Marketplace.of(spark, source).raw
    codes = union_by_name(
        raw[table].unpivot(
            F.lit(table).alias("table_name"), list(columns), "column_name", "code"
        )
        for table, columns in CODE_COLUMNS.items()
    )
    counts = codes.dropna().groupBy(codes.columns).agg(F.count("*").alias("row_count"))
    # Each window partition has one row per variant of a code.
    code_window = Window.partitionBy(
        "table_name", "column_name", F.lower(F.trim("code"))
    )
    canonical = F.first("code").over(code_window.orderBy(F.desc("row_count"), "code"))
    return counts.withColumn("usual_code", canonical).where(
        F.col("code") != F.col("usual_code")
    )


def gmv_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile gross merchandise value (GMV) with the monthly revenue report.

    Each payment is assigned one ``treatment``. All rows sum to report A's total. The two reported
    treatments sum to report B's total, which includes abandoned orders.
    """
    market = Marketplace.of(spark, source)
    rules = market.rules
    treatment = (
        F.when(F.isnull("order_id"), "no_order_id")
        .when(F.isnull("is_known"), "unknown_order")
        .when(F.isnull("ano_mes"), "no_purchase_time")
        .when(
            ~F.col("ano_mes").between(rules.first_month, rules.last_month),
            "outside_period",
        )
        .when(is_abandoned(rules), "reported_but_abandoned")
        .otherwise("reported")
    )
    treatment_totals = (
        market.payments.groupBy("order_id")
        .agg(
            F.count("*").alias("payment_rows"),
            sum_cents("payment_value").alias("cents"),
        )
        .join(market.orders.withColumn("is_known", F.lit(True)), "order_id", "left")
        .groupBy(treatment.alias("treatment"))
        .agg(F.sum("payment_rows").alias("payment_rows"), F.sum("cents").alias("cents"))
    )
    return treatment_totals.select(
        "treatment",
        "payment_rows",
        to_reais("cents").alias("payment_value"),
        percent("cents", grand_total("cents")).alias("gmv_pct"),
    )


def repeated_row_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the revenue attributable to exact duplicate rows in payments and items.

    Reports do not deduplicate, so they overstate by this amount if duplicates are export errors.
    """
    raw = Marketplace.of(spark, source).raw

    def compute_impact(table: str, column: str) -> DataFrame:
        df = raw[table]
        row_counts = df.groupBy(*map(named, df.columns)).agg(
            F.count("*").alias("_copies")
        )
        dup_count = F.col("_copies") - 1
        total_cents, dup_cents = (
            sum_or_zero(to_cents(column) * n) for n in (dup_count + 1, dup_count)
        )
        return row_counts.agg(
            F.lit(table).alias("table_name"),
            sum_or_zero(dup_count).alias("repeated_rows"),
            to_reais(total_cents).alias("revenue"),
            to_reais(dup_cents).alias("repeated_revenue"),
            percent(dup_cents, total_cents).alias("repeated_pct"),
        )

    return union_by_name(
        compute_impact(table, column) for table, column in AMOUNT_COLUMNS.items()
    )


def with_failed_rules(orders: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``broken_rules`` column listing the validation checks each raw order fails."""
    parsed = {
        f"_{name}": parse_time(name, rules.format_of(name)) for name in ORDER_TIMES
    }
    ts_cols = {name: F.col(f"_{name}") for name in ORDER_TIMES}
    checks = {
        "unreadable_time": any_of(
            F.isnotnull(name) & ts_cols[name].isNull() for name in ORDER_TIMES
        ),
        "missing_required": (
            F.isnull("customer_id")
            | F.isnull("order_status")
            | ts_cols[PURCHASED_AT].isNull()
        ),
        "delivered_without_date": is_delivered(rules) & ts_cols[DELIVERED_AT].isNull(),
        "steps_out_of_order": any_of(
            ts_cols[step] < ts_cols[earlier_step]
            for index, step in enumerate(ORDER_STEPS)
            for earlier_step in ORDER_STEPS[:index]
        ),
    }
    outcomes = [
        F.when(failed, rule).otherwise("passed") for rule, failed in checks.items()
    ]
    failed_rules = F.array_remove(F.array(*outcomes), "passed")
    return (
        orders.withColumns(parsed)
        .withColumn("broken_rules", failed_rules)
        .drop(*parsed)
    )


def validate_orders(
    orders: DataFrame, output_dir: str, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Validate and write raw orders, then return the stored accepted and quarantined rows.

    The partitions are ``output_dir/orders/outcome=accepted`` and ``outcome=quarantined``. Both are
    written in a single pass, so each order lands in exactly one. Raw values are preserved.
    """
    outcome = F.when(F.size("broken_rules") == 0, "accepted").otherwise("quarantined")
    validated = with_failed_rules(orders, rules).withColumn("outcome", outcome)
    stored = store(
        validated, f"{output_dir}/orders", "validation", partition_by="outcome"
    )
    accepted = stored.where(F.col("outcome") == "accepted").drop(
        "outcome", "broken_rules"
    )
    return accepted, stored.where(F.col("outcome") == "quarantined").drop("outcome")


def quarantine_orders(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed, incomplete or inconsistent orders and return one row per violation."""
    market = Marketplace.of(spark, source)
    output_dir = output_dir or new_temp_path(spark, "validation")
    _, quarantined = validate_orders(
        market.raw[schemas.ORDERS], output_dir, market.rules
    )
    return quarantined.select("order_id", F.explode("broken_rules").alias("rule"))
