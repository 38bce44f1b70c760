"""Dashboard star schema: a sales fact table with product, seller and customer dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.functions.times import day_of
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import union_by_name
from quitanda.operators.joins import join_dimension
from quitanda.schemas import ITEMS, ORDERS, PURCHASED_AT
from quitanda.session import new_temp_path
from quitanda.sources.parquet import store_tables

UNKNOWN_KEY = 0

_JOB_NAME = "star-schema"
# The attribute displayed alongside each dimension's surrogate and natural keys.
_DISPLAY_COLUMNS = {
    "product": "category_en",
    "seller": "seller_state",
    "customer": "customer_state",
}
_SALE_COLUMNS = ("order_id", "order_item_id", "purchase_date")
_MONEY_COLUMNS = ("price", "freight_value")


def _build_dimension(members: DataFrame, key_col: str) -> DataFrame:
    """Assign positive surrogate keys without a shuffle, and append the unknown member."""
    keyed_members = members.select(
        (F.monotonically_increasing_id() + 1).alias(key_col), "*"
    )
    unknown_member = members.sparkSession.range(
        UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
    )
    return union_by_name([keyed_members, unknown_member.toDF(key_col)])


def write_star_schema(
    spark: SparkSession, source: Source, folder: str
) -> dict[str, DataFrame]:
    """Write the ``product``, ``seller``, ``customer`` and ``sales`` tables and read them back.

    Surrogate keys are looked up in the written dimensions, so a task retry cannot change a key the
    fact table references. Keys are only stable within a run; a rerun overwrites all four tables.
    """
    market = Marketplace.of(spark, source)
    members = {
        "product": market.translated(market.products),
        "seller": market.sellers.dropDuplicates(["seller_id"]),
        "customer": market.customers,
    }
    dimensions = {
        name: _build_dimension(table, f"{name}_key") for name, table in members.items()
    }
    stored_dimensions = store_tables(spark, dimensions, folder, _JOB_NAME)

    def with_surrogate_key(df: DataFrame, name: str, raw_table: str) -> DataFrame:
        key_lookup = stored_dimensions[name].select(f"{name}_id", f"{name}_key")
        return join_dimension(
            df, key_lookup, f"{name}_id", "left", keys_from=market.raw[raw_table]
        )

    orders = with_surrogate_key(market.orders, "customer", ORDERS)
    orders = orders.select(
        "order_id", "customer_key", day_of(PURCHASED_AT).alias("purchase_date")
    )
    sales = join_dimension(market.raw[ITEMS], orders, "order_id", "left")
    sales = with_surrogate_key(
        with_surrogate_key(sales, "product", ITEMS), "seller", ITEMS
    )
    keys = [f"{name}_key" for name in members]
    sales = sales.select(*_SALE_COLUMNS, *keys, *_MONEY_COLUMNS).fillna(
        UNKNOWN_KEY, keys
    )
    return stored_dimensions | store_tables(spark, {"sales": sales}, folder, _JOB_NAME)


def publish_star_schema(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write the star schema and return the sales joined to their dimension IDs and attributes.

    Every foreign key resolves: null or unmatched IDs map to the unknown member, whose attributes
    are null.
    """
    tables = write_star_schema(spark, source, folder or new_temp_path(spark, _JOB_NAME))
    sales, columns = tables["sales"], []
    for name, attribute in _DISPLAY_COLUMNS.items():
        dim_columns = [f"{name}_key", f"{name}_id", attribute]
        sales = join_dimension(
            sales,
            tables[name].select(dim_columns),
            dim_columns[0],
            keys_from=tables["sales"],
        )
        columns += dim_columns
    return sales.select(*_SALE_COLUMNS, *columns, *_MONEY_COLUMNS)
