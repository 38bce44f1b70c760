"""Access to the marketplace's raw, cleaned and enriched tables."""

from __future__ import annotations

import os
from collections.abc import Mapping
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda import schemas
from quitanda.config import Rules
from quitanda.functions.times import day_of
from quitanda.operators import cleaning, enrichment
from quitanda.operators.joins import join_dimension
from quitanda.operators.quantiles import column_medians
from quitanda.schemas import PURCHASED_AT
from quitanda.sources.parquet import ParquetTables


class Marketplace:
    """Raw tables, business rules, and the tables derived from them.

    Derived tables are lazy plans, built on first access. A job scans only the tables and columns
    it needs, and the raw tables are never modified.
    """

    def __init__(self, raw: Mapping[str, DataFrame], rules: Rules = Rules()) -> None:
        self.raw = raw
        self.rules = rules

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, rules: Rules = Rules()
    ) -> Marketplace:
        """Create a marketplace from the ``NAME.parquet`` tables in ``folder``."""
        return cls(ParquetTables(spark, folder), rules)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Marketplace:
        """Return a marketplace as is, or load one from a Parquet directory with default rules."""
        return (
            source
            if isinstance(source, cls)
            else cls.from_parquet(spark, os.fspath(source))
        )

    @property
    def payments(self) -> DataFrame:
        """Payments, which need no cleaning."""
        return self.raw[schemas.PAYMENTS]

    @property
    def customers(self) -> DataFrame:
        """Customers, which need no cleaning. One person may have multiple records."""
        return self.raw[schemas.CUSTOMERS]

    @property
    def sellers(self) -> DataFrame:
        """Sellers, which need no cleaning. May contain duplicate rows."""
        return self.raw[schemas.SELLERS]

    @cached_property
    def orders(self) -> DataFrame:
        """Orders with parsed timestamps and ``ano_mes``. Approval timestamps are not imputed."""
        return self._typed(self.raw[schemas.ORDERS])

    @cached_property
    def approval_lag(self) -> DataFrame:
        """A single row with the median lag used to impute approval timestamps."""
        return cleaning.approval_lag(self.orders)

    @cached_property
    def repaired_orders(self) -> DataFrame:
        """``orders`` with missing approval timestamps imputed for delivered orders."""
        return cleaning.repair_approvals(self.orders, self.approval_lag, self.rules)

    @cached_property
    def reviews(self) -> DataFrame:
        """Reviews with placeholders for missing text."""
        return cleaning.fill_review_texts(self.raw[schemas.REVIEWS], self.rules)

    @cached_property
    def complaints(self) -> DataFrame:
        """Reviews classified as complaints, with the reason in ``motivo``."""
        return enrichment.complaints(self.reviews, self.rules)

    @cached_property
    def product_medians(self) -> DataFrame:
        """A single row with the medians used to impute missing product measurements."""
        return column_medians(self.raw[schemas.PRODUCTS], schemas.PRODUCT_MEASURES)

    @cached_property
    def products(self) -> DataFrame:
        """Products with missing categories and measurements imputed."""
        categorized = cleaning.fill_categories(self.raw[schemas.PRODUCTS], self.rules)
        return cleaning.fill_nulls_from(categorized, self.product_medians)

    @cached_property
    def categories(self) -> DataFrame:
        """Lookup from ``product_id`` to ``product_category_name`` and English ``category_en``."""
        categories = self.raw[schemas.PRODUCTS].select(
            "product_id", "product_category_name"
        )
        return self.translated(cleaning.fill_categories(categories, self.rules))

    @cached_property
    def items(self) -> DataFrame:
        """Items with ``freight_ratio`` and ``frete_alto``."""
        return enrichment.with_freight_measures(self.raw[schemas.ITEMS], self.rules)

    @cached_property
    def deliveries(self) -> DataFrame:
        """Delivered ``orders`` with lead time, delay and late flag."""
        return enrichment.measure_deliveries(self.orders, self.rules)

    @cached_property
    def order_payments(self) -> DataFrame:
        """Payments aggregated by order id, with ``payment_rows`` and ``paid_cents``."""
        return enrichment.payments_per_order(self.payments)

    @cached_property
    def order_scores(self) -> DataFrame:
        """Reviews aggregated by order id, with the count and sum of scores."""
        return enrichment.reviews_per_order(self.reviews)

    def stream(self, table: str) -> DataFrame:
        """Read a raw table as a streaming file source."""
        if not isinstance(self.raw, ParquetTables):
            raise TypeError(
                "Only the tables of a Parquet folder can be read as streams"
            )
        return self.raw.stream(table)

    def translated(self, products: DataFrame) -> DataFrame:
        """Add the English category name, ``category_en``, to ``products``."""
        translation = self.raw[schemas.TRANSLATION]
        return enrichment.with_english_category(products, translation, self.rules)

    def with_customer(self, orders: DataFrame, *columns: str) -> DataFrame:
        """Join customer ``columns`` onto ``orders``, dropping orders missing any of them."""
        customers = self.customers.select("customer_id", *columns)
        for name in columns:
            customers = customers.where(F.col(name).isNotNull())
        return join_dimension(
            orders, customers, "customer_id", keys_from=self.raw[schemas.ORDERS]
        )

    def with_state(self, orders: DataFrame) -> DataFrame:
        """Left join ``customer_state`` onto ``orders``."""
        states = self.customers.select("customer_id", "customer_state")
        return join_dimension(
            orders, states, "customer_id", "left", keys_from=self.raw[schemas.ORDERS]
        )

    def with_category(self, items: DataFrame) -> DataFrame:
        """Join ``category_en`` onto ``items``, dropping items with no matching product."""
        categories = self.categories.select("product_id", "category_en")
        return join_dimension(
            items, categories, "product_id", keys_from=self.raw[schemas.ITEMS]
        )

    def orders_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return ``orders`` purchased between ``start_date`` and ``end_date``, inclusive."""
        orders = self.raw[schemas.ORDERS]
        if self.rules.format_of(PURCHASED_AT) is not None:
            return self.orders.where(day_of(PURCHASED_AT).between(start_date, end_date))
        # ISO timestamps sort lexicographically, and filtering on the raw string lets predicate
        # pushdown skip Parquet row groups.
        purchased_at = F.col(PURCHASED_AT)
        end_exclusive = end_date + timedelta(days=1)
        candidates = orders.where(
            (purchased_at >= start_date.isoformat())
            & (purchased_at < end_exclusive.isoformat())
        )
        return self._typed(candidates).where(purchased_at.isNotNull())

    def orders_in_period(self) -> DataFrame:
        """Return ``orders`` purchased in the reporting period."""
        return self.orders_between(self.rules.first_day, self.rules.last_day)

    def _typed(self, orders: DataFrame) -> DataFrame:
        return enrichment.with_purchase_month(
            cleaning.parse_order_times(orders, self.rules)
        )


# The data source type accepted by every query.
Source = Marketplace | str | os.PathLike
