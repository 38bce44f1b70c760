"""The enrichment stage: categories, months, freight and delivery metrics, and the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.functions.numbers import to_reais
from quitanda.marketplace import Marketplace, Source
from quitanda.operators import enrichment
from quitanda.operators.aggregates import union_by_name
from quitanda.operators.joins import join_dimension
from quitanda.plans.quality import clean_orders
from quitanda.sources.parquet import store_tables


def translate_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's category in Portuguese and English."""
    return Marketplace.of(spark, source).categories


def enriched_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned products with all their measures and their English category."""
    market = Marketplace.of(spark, source)
    return market.translated(market.products)


def enriched_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return order items with freight metrics and category (null for unknown products)."""
    market = Marketplace.of(spark, source)
    return join_dimension(market.items, market.categories, "product_id", "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "price",
        "freight_value",
        "freight_ratio",
        "frete_alto",
        "category_en",
    )


def delivered_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lead time, delay and late flag for each delivered order."""
    return Marketplace.of(spark, source).deliveries.select(
        "order_id", "customer_id", "lead_time_dias", "atraso_dias", "entregue_atrasado"
    )


def delivered_table(spark: SparkSession, source: Source) -> DataFrame:
    """Return delivered orders with all cleaned columns, followed by the delivery metrics."""
    market = Marketplace.of(spark, source)
    return enrichment.measure_deliveries(clean_orders(spark, market), market.rules)


def master_table(spark: SparkSession, source: Source) -> DataFrame:
    """Build the analytics table: one row per delivered order and review, with state and buyer."""
    market = Marketplace.of(spark, source)
    return enrichment.master_table(
        delivered_table(spark, market), market.reviews, market.customers
    )


def paid_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that have a payment, with their purchase month and payment total."""
    market = Marketplace.of(spark, source)
    return market.orders.join(market.order_payments, "order_id").select(
        "order_id",
        "order_status",
        "ano_mes",
        "payment_rows",
        to_reais("paid_cents").alias("payment_value"),
    )


def orders_per_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct orders per unique customer, across all their customer records."""
    market = Marketplace.of(spark, source)
    return (
        market.with_customer(market.orders, "customer_unique_id")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("order_count"))
        .withColumn("is_repeat", F.col("order_count") > 1)
    )


def enriched_tables(
    spark: SparkSession, source: Source, folder: str | None = None
) -> dict[str, DataFrame]:
    """Build the stage's output from the cleaned tables, materializing it in ``folder`` if given.

    With a ``folder``, the delivered and master tables are built from the stored orders, so
    timestamps are parsed and the median lag is computed only once.
    """
    market = Marketplace.of(spark, source)

    def maybe_store(**tables: DataFrame) -> dict[str, DataFrame]:
        return (
            tables
            if folder is None
            else store_tables(spark, tables, folder, "enrichment")
        )

    products = enriched_products(spark, market)
    base_tables = maybe_store(
        orders=market.repaired_orders, items=market.items, products=products
    )
    delivered = enrichment.measure_deliveries(
        base_tables["orders"].drop("ano_mes"), market.rules
    )
    master = enrichment.master_table(delivered, market.reviews, market.customers)
    return {**base_tables, **maybe_store(delivered=delivered, mestre=master)}


def enrich_dataset(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Run the stage and report each table's row count and a validation count for its new columns.

    The checks count purchase months, high-freight items, untranslated products, late deliveries,
    and master rows with both a score and a state. If ``folder`` is given, the tables are written
    there and the counts are computed from the written data.
    """
    market = Marketplace.of(spark, source)
    tables = enriched_tables(spark, market, folder)
    checks = {
        "orders": F.count_distinct("ano_mes"),
        "items": F.count_if("frete_alto"),
        "products": F.count_if(
            F.col("category_en") == market.rules.untranslated_category
        ),
        "delivered": F.count_if("entregue_atrasado"),
        "mestre": F.count_if(
            F.isnotnull("review_score") & F.isnotnull("customer_state")
        ),
    }
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            checks[name].alias("check_count"),
        )
        for name, df in tables.items()
    )
