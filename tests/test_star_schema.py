"""Test that the star schema contains each sale exactly once and has referential integrity."""

from __future__ import annotations

import pytest

from quitanda.plans.star_schema import publish_star_schema
from quitanda.session import settings
from quitanda.statements import load_statement
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    collect_rows,
    sample_folder,
)

SURROGATE_KEYS = ("product_key", "seller_key", "customer_key")
DIMENSION_SQL = {
    "product": load_statement("enriched_products"),
    "seller": "SELECT DISTINCT * FROM market_sellers",
    "customer": "FROM market_customers",
}


@pytest.mark.parametrize("tables", ["sample", "odd_as_if_huge", "empty"])
def test_fact_and_dimension_tables_match_source_tables(
    spark, odd_folder, empty_folder, tmp_path, tables
):
    source, conf, num_runs = {
        "sample": (sample_folder("sf0.001"), {}, 2),
        "odd_as_if_huge": (odd_folder, LARGE_DATA_CONF, 1),
        "empty": (empty_folder, {}, 1),
    }[tables]
    with settings(spark, conf):
        for _ in range(num_runs):
            sales = publish_star_schema(spark, source, str(tmp_path))
        assert_matches_sql(
            sales.drop(*SURROGATE_KEYS), source, load_statement("sales_with_members")
        )

    for name, expected_sql in DIMENSION_SQL.items():
        key = f"{name}_key"
        dimension = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert_matches_sql(
            dimension.where(f"{key} > 0").drop(key), source, expected_sql
        )
        rows = sorted(collect_rows(dimension), key=lambda row: row[0])
        assert rows[0] == (0, *[None] * (len(dimension.columns) - 1))
        assert len({row[0] for row in rows}) == len(rows)
    fact_columns = spark.read.parquet(f"{tmp_path}/sales.parquet").columns
    assert fact_columns == [
        "order_id",
        "order_item_id",
        "purchase_date",
        *SURROGATE_KEYS,
        "price",
        "freight_value",
    ]
