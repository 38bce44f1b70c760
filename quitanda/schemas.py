"""Names, columns and types of the marketplace's raw tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

ORDERS = "market_orders"
PAYMENTS = "order_payments"
REVIEWS = "order_reviews"
ITEMS = "order_items"
CUSTOMERS = "market_customers"
PRODUCTS = "market_products"
SELLERS = "market_sellers"
TRANSLATION = "category_translation"
UPDATES = "order_updates"

# The eight input tables of the batch job. Excludes the change feed.
EXPORTS = (ORDERS, PAYMENTS, REVIEWS, ITEMS, CUSTOMERS, PRODUCTS, SELLERS, TRANSLATION)

# Order timestamp columns, as named in the export.
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
HANDED_OVER_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_AT = "order_estimated_delivery_date"
ORDER_STEPS = (PURCHASED_AT, APPROVED_AT, HANDED_OVER_AT, DELIVERED_AT)
ORDER_TIMES = (*ORDER_STEPS, ESTIMATED_AT)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMES)

# All columns that store timestamps as strings.
REVIEW_TIMES = ("review_creation_date", "review_answer_timestamp")
TIME_COLUMNS = (*ORDER_TIMES, "shipping_limit_date", *REVIEW_TIMES)

# Numeric product columns. The "lenght" misspelling comes from the export.
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


class InputError(ValueError):
    """Raised when an input table or one of its required columns is missing."""


@dataclass(frozen=True)
class TableSchema:
    """Column names and their Spark types. The batch job does not need the ``optional`` columns."""

    types: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())

    @property
    def required(self) -> list[str]:
        """The columns required by the batch job."""
        return [name for name in self.types if name not in self.optional]

    def require(self, columns: Collection[str], path: str) -> None:
        """Raise ``InputError`` listing any required columns missing from ``columns``."""
        missing = [name for name in self.required if name not in columns]
        if missing:
            raise InputError(f"{path} lacks the required columns {', '.join(missing)}")


# order_id, customer_id and product_id are the primary keys of orders, customers and products. All
# other columns are nullable, and the other tables may contain duplicate rows.
SCHEMAS = {
    ORDERS: TableSchema(dict.fromkeys(ORDER_COLUMNS, "string")),
    PAYMENTS: TableSchema(
        {
            "order_id": "string",
            "payment_sequential": "int",
            "payment_type": "string",
            "payment_installments": "int",
            "payment_value": "double",
        },
        optional=("payment_sequential",),
    ),
    REVIEWS: TableSchema(
        {
            "review_id": "string",
            "order_id": "string",
            "review_score": "int",
            "review_comment_title": "string",
            "review_comment_message": "string",
            "review_creation_date": "string",
            "review_answer_timestamp": "string",
        },
        optional=("review_id", "review_creation_date", "review_answer_timestamp"),
    ),
    ITEMS: TableSchema(
        {
            "order_id": "string",
            "order_item_id": "int",
            "product_id": "string",
            "seller_id": "string",
            "shipping_limit_date": "string",
            "price": "double",
            "freight_value": "double",
        },
        optional=("order_id", "order_item_id", "seller_id", "shipping_limit_date"),
    ),
    CUSTOMERS: TableSchema(
        {
            "customer_id": "string",
            "customer_unique_id": "string",
            "customer_zip_code_prefix": "string",
            "customer_city": "string",
            "customer_state": "string",
        },
        optional=("customer_zip_code_prefix", "customer_city"),
    ),
    PRODUCTS: TableSchema(
        {
            "product_id": "string",
            "product_category_name": "string",
            **dict.fromkeys(PRODUCT_MEASURES, "double"),
        }
    ),
    SELLERS: TableSchema(
        {
            "seller_id": "string",
            "seller_zip_code_prefix": "string",
            "seller_city": "string",
            "seller_state": "string",
        },
        optional=("seller_zip_code_prefix", "seller_city", "seller_state"),
    ),
    TRANSLATION: TableSchema(
        {
            "line_no": "bigint",
            "product_category_name": "string",
            "product_category_name_english": "string",
        }
    ),
    UPDATES: TableSchema(
        {
            "update_id": "bigint",
            "updated_at": "timestamp_ntz",
            **dict.fromkeys(ORDER_COLUMNS, "string"),
        }
    ),
}
