"""Totals, counts and rankings: the metrics underlying the reports, plus supporting breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.functions import business
from quitanda.functions.numbers import (
    mean_amount,
    rounded_percent,
    rounded_ratio,
    to_reais,
    sum_or_zero,
    sum_cents,
)
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import (
    sort_descending,
    share_of_total,
    combine_aggregates,
    top_k,
    value_counts,
)
from quitanda.operators.quantiles import median


def payment_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the count and total value of all payments."""
    return Marketplace.of(spark, source).payments.agg(
        F.count("*").alias("transacoes"),
        to_reais(sum_cents("payment_value")).alias("GMV_total_R$"),
    )


def order_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total payment value for each order ID."""
    totals = Marketplace.of(spark, source).order_payments
    return totals.select("order_id", to_reais("paid_cents").alias("payment_value"))


def order_value_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the mean and exact median amount paid per order."""
    return summarize_order_values(Marketplace.of(spark, source).order_payments)


def summarize_order_values(totals: DataFrame) -> DataFrame:
    """Compute the mean and exact median order value from ``paid_cents``, ignoring nulls."""
    mean = mean_amount(F.sum("paid_cents"), F.count("paid_cents"))
    return combine_aggregates(
        totals.agg(mean.alias("ticket_medio_R$")),
        median(totals, "paid_cents").select(
            to_reais(F.rint("median")).alias("ticket_mediana_R$")
        ),
    )


def distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with exact distinct counts of orders, customers and sellers."""
    market = Marketplace.of(spark, source)
    return combine_aggregates(
        market.orders.agg(F.count_distinct("order_id").alias("total_pedidos")),
        market.customers.agg(
            F.count_distinct("customer_unique_id").alias("total_clientes")
        ),
        market.sellers.agg(F.count_distinct("seller_id").alias("total_vendedores")),
    )


def money_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row comparing payment totals with item price and freight totals."""
    market = Marketplace.of(spark, source)
    item_totals = market.items.agg(
        F.count("*").alias("qtd_itens"),
        to_reais(sum_cents("price")).alias("itens_R$"),
        to_reais(sum_cents("freight_value")).alias("frete_R$"),
    )
    return combine_aggregates(payment_totals(spark, market), item_totals)


def revenue_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return paid order counts and revenue by purchase month, with no reporting period filter."""
    market = Marketplace.of(spark, source)
    return (
        market.orders.join(market.order_payments, "order_id")
        .groupBy("ano_mes")
        .agg(
            F.count("*").alias("pedidos"),
            to_reais(F.sum("paid_cents")).alias("receita"),
        )
        .where(F.col("ano_mes").isNotNull())
    )


def orders_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by status, most frequent first."""
    orders = Marketplace.of(spark, source).orders
    counts = value_counts(orders, "order_status", "order_status", "pedidos")
    return sort_descending(counts, "pedidos", "order_status")


def orders_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders, paid or unpaid, by purchase month in chronological order."""
    orders = Marketplace.of(spark, source).orders
    return value_counts(orders, "ano_mes", "ano_mes", "pedidos").orderBy("ano_mes")


def score_by_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean review score by delivery delay in days."""
    market = Marketplace.of(spark, source)
    return (
        market.deliveries.join(market.order_scores, "order_id")
        .groupBy("atraso_dias")
        .agg(
            rounded_ratio(F.sum("score_sum"), F.sum("score_count")).alias("nota_media")
        )
        .where(F.col("atraso_dias").isNotNull())
    )


def card_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize card payments and long receivables in one row: count, value and mean instalments."""
    market = Marketplace.of(spark, source)
    conditions = {
        "card": business.is_card_payment(market.rules),
        "long": business.is_long_receivable(market.rules),
    }
    agg_exprs = []
    for prefix, condition in conditions.items():
        agg_exprs += [
            F.count_if(condition).alias(f"{prefix}_payments"),
            to_reais(sum_cents(F.when(condition, F.col("payment_value")))).alias(
                f"{prefix}_value"
            ),
            F.avg(F.when(condition, F.col("payment_installments"))).alias(
                f"{prefix}_mean_instalments"
            ),
        ]
    return market.payments.agg(*agg_exprs)


def instalment_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of card transactions and card payment value by instalment count."""
    market = Marketplace.of(spark, source)
    card_payments = market.payments.where(business.is_card_payment(market.rules))
    instalment_totals = (
        card_payments.where(F.col("payment_installments").isNotNull())
        .groupBy(F.col("payment_installments").alias("parcelas"))
        .agg(
            F.count("*").alias("transacoes"), sum_cents("payment_value").alias("cents")
        )
    )
    return instalment_totals.select(
        "parcelas",
        "transacoes",
        share_of_total("transacoes").alias("pct"),
        share_of_total("cents").alias("pct_valor"),
    )


def aggregate_category_sales(market: Marketplace) -> DataFrame:
    """Count items and sum price and freight in cents by ``categoria`` (null for unknown products).

    Items are pre-aggregated by product so that best-sellers do not skew the join.
    """
    product_totals = market.items.groupBy("product_id").agg(
        F.count("*").alias("items"),
        sum_cents("price").alias("price_cents"),
        sum_cents("freight_value").alias("freight_cents"),
    )
    return (
        product_totals.join(market.categories, "product_id", "left")
        .groupBy(F.col("category_en").alias("categoria"))
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("items", "price_cents", "freight_cents")
            )
        )
    )


def category_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Return all categories sorted by revenue, highest first."""
    sales = aggregate_category_sales(Marketplace.of(spark, source)).where(
        F.col("categoria").isNotNull()
    )
    revenue = sales.select("categoria", to_reais("price_cents").alias("receita_R$"))
    return sort_descending(revenue, "receita_R$", "categoria")


def category_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each category's revenue per item and freight as a percentage of revenue."""
    sales = aggregate_category_sales(Marketplace.of(spark, source)).where(
        F.col("categoria").isNotNull()
    )
    return sales.select(
        "categoria",
        mean_amount("price_cents", "items").alias("receita_por_item"),
        rounded_percent("freight_cents", "price_cents").alias("pct_frete"),
    )


def top_sellers(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return the top ``count`` sellers by revenue, highest first."""
    items = Marketplace.of(spark, source).items.where(F.col("seller_id").isNotNull())
    revenue = items.groupBy("seller_id").agg(
        to_reais(sum_cents("price")).alias("receita_R$")
    )
    return top_k(revenue, "receita_R$", "seller_id", count)
