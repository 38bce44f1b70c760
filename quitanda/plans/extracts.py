"""Row-level extracts: the records behind a report metric, or the output of one transformation.

Analysts use them to trace a metric back to its orders, payments, items or reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quitanda.functions import business
from quitanda.functions.numbers import to_reais
from quitanda.functions.times import add_hours, elapsed_days, elapsed_hours
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.enrichment import with_review_scores
from quitanda.operators.joins import join_dimension
from quitanda.plans.enrichment import enriched_items
from quitanda.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
    ORDER_COLUMNS,
    PRODUCT_MEASURES,
    PURCHASED_AT,
    TableSchema,
)
from quitanda.session import new_temp_path
from quitanda.sources.csv import read_csv, write_csv


def recorded_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return all orders with timestamps parsed but not imputed. Unparseable values are null."""
    return Marketplace.of(spark, source).orders.select(*ORDER_COLUMNS)


def purchase_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reporting month of each order."""
    return Marketplace.of(spark, source).orders.select(
        "order_id", PURCHASED_AT, "ano_mes"
    )


def orders_in_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders placed in the reporting period."""
    orders = Marketplace.of(spark, source).orders_in_period()
    return orders.select("order_id", "order_status", PURCHASED_AT, "ano_mes")


def approval_lags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the hours from purchase to approval for each order, before imputation."""
    lag = elapsed_hours(PURCHASED_AT, APPROVED_AT)
    return Marketplace.of(spark, source).orders.select(
        "order_id", lag.alias("approval_lag_hours")
    )


def expected_approvals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's actual and expected (purchase plus median lag) approval timestamps."""
    market = Marketplace.of(spark, source)
    expected = add_hours(
        PURCHASED_AT, market.approval_lag.select("median_lag_hours").scalar()
    )
    return market.orders.select(
        "order_id", APPROVED_AT, expected.alias("expected_approval_at")
    )


def unapproved_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Return delivered orders with no valid approval timestamp, which cleaning later imputes."""
    market = Marketplace.of(spark, source)
    return market.orders.where(business.is_missing_approval(market.rules)).select(
        *ORDER_COLUMNS
    )


def repaired_approvals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's approval timestamp after imputation."""
    orders = Marketplace.of(spark, source).repaired_orders
    return orders.select("order_id", "order_status", PURCHASED_AT, APPROVED_AT)


def promised_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the whole days from purchase to estimated delivery for each order."""
    days = elapsed_days(PURCHASED_AT, ESTIMATED_AT)
    return Marketplace.of(spark, source).orders.select(
        "order_id", days.alias("promised_days")
    )


def lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivery's lead time with its purchase and delivery timestamps."""
    deliveries = Marketplace.of(spark, source).deliveries
    return deliveries.select("order_id", PURCHASED_AT, DELIVERED_AT, "lead_time_dias")


def delivery_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivery's delay with its estimated and actual delivery timestamps."""
    deliveries = Marketplace.of(spark, source).deliveries
    return deliveries.select("order_id", ESTIMATED_AT, DELIVERED_AT, "atraso_dias")


def late_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivery's delay and late flag."""
    deliveries = Marketplace.of(spark, source).deliveries
    return deliveries.select("order_id", "atraso_dias", "entregue_atrasado")


def lateness_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivery's status label, as used in the lateness report."""
    label = business.lateness_label("entregue_atrasado")
    return Marketplace.of(spark, source).deliveries.select(
        "order_id", label.alias("status")
    )


def delivery_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Join delivery lateness to review scores. The score is null for orders without a review."""
    market = Marketplace.of(spark, source)
    deliveries = market.deliveries.select(
        "order_id", "atraso_dias", "entregue_atrasado"
    )
    return with_review_scores(deliveries, market.reviews)


def orders_with_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the full record and total paid for each order that has a payment."""
    market = Marketplace.of(spark, source)
    paid_orders = market.orders.join(market.order_payments, "order_id")
    return paid_orders.select(
        *ORDER_COLUMNS, to_reais("paid_cents").alias("payment_value")
    )


def orders_with_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Join orders to their full customer records, dropping unmatched orders."""
    market = Marketplace.of(spark, source)
    orders = market.orders.select("order_id", "customer_id", "order_status")
    return join_dimension(orders, market.customers, "customer_id")


def payment_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return all payments with the Portuguese column names used by the dashboards."""
    payments = Marketplace.of(spark, source).payments
    ledger = payments.select(
        "order_id", "payment_type", "payment_installments", "payment_value"
    )
    return ledger.toDF("pedido", "tipo", "parcelas", "valor_R$")


def card_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payments made by credit card."""
    market = Marketplace.of(spark, source)
    return market.payments.where(business.is_card_payment(market.rules))


def labelled_card_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return card payments labelled as paid upfront or in instalments."""
    return card_payments(spark, source).withColumn("tipo", business.instalment_label())


def long_card_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return card payments classified as long receivables."""
    market = Marketplace.of(spark, source)
    return market.payments.where(business.is_long_receivable(market.rules))


def freight_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's freight-to-price ratio."""
    items = Marketplace.of(spark, source).items
    return items.select(
        "order_id", "order_item_id", "price", "freight_value", "freight_ratio"
    )


def freight_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's freight ratio and high-freight flag."""
    items = Marketplace.of(spark, source).items
    return items.select("order_id", "order_item_id", "freight_ratio", "frete_alto")


def item_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return the category each item's revenue is attributed to, or null for unknown products."""
    return enriched_items(spark, source).select(
        "order_id", "product_id", "price", "category_en"
    )


def export_items(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write the enriched items to ``folder/items`` as CSV and read them back."""
    items = enriched_items(spark, source)
    path = f"{folder or new_temp_path(spark, 'extracts')}/items"
    write_csv(items, path, "item export")
    return read_csv(spark, path, TableSchema(dict(items.dtypes)), missing_tokens=())


def product_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's Portuguese category, with nulls replaced by the placeholder."""
    return Marketplace.of(spark, source).products.select(
        "product_id", "product_category_name"
    )


def product_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's seven measures, with nulls imputed from the column medians."""
    return Marketplace.of(spark, source).products.select(
        "product_id", *PRODUCT_MEASURES
    )


def review_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each review's order ID and score without reading the text columns."""
    return Marketplace.of(spark, source).reviews.select("order_id", "review_score")


def review_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each review's title and message, with nulls replaced by placeholders."""
    reviews = Marketplace.of(spark, source).reviews
    return reviews.select("review_id", "review_comment_title", "review_comment_message")


def commented_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reviews that have a message other than the placeholder."""
    market = Marketplace.of(spark, source)
    return market.reviews.where(business.has_message(market.rules))
