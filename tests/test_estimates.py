"""Test that sketch estimates stay within error bounds on sample, edge-case and empty tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quitanda import Marketplace
from quitanda.analytics import estimates
from quitanda.schemas import ITEMS, PRODUCT_MEASURES, PRODUCTS
from quitanda.statements import load_statement
from tests.support import collect_rows, sample_folder, fetch_sql_rows


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, odd_folder, empty_folder) -> str:
    folders = {
        "sample": sample_folder("sf0.1"),
        "odd": odd_folder,
        "empty": empty_folder,
    }
    return folders[request.param]


def column(folder: str, name: str, table: str) -> list:
    return [value for (value,) in fetch_sql_rows(folder, f"SELECT {name} FROM {table}")]


def assert_near_quantile(estimate, values: list, quantile: float) -> None:
    non_null = np.array([value for value in values if value is not None])
    assert (estimate is None) == (len(non_null) == 0)
    if estimate is not None:
        assert estimate in non_null
        assert (non_null < estimate).mean() <= quantile + 0.005
        assert (non_null <= estimate).mean() >= quantile - 0.005


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_approx_gmv_summary(spark, folder):
    ((total, median, *counts),) = collect_rows(
        estimates.approx_gmv_summary(spark, folder)
    )
    ((exact_total, _, _, *exact_counts),) = fetch_sql_rows(
        folder, load_statement("gmv_summary")
    )
    assert total == exact_total
    assert counts == approx_count(exact_counts)
    order_totals = column(
        folder, "payment_value", f"({load_statement('order_values')})"
    )
    assert_near_quantile(median, order_totals, 0.5)


def test_approx_fill_medians(spark, folder):
    tables = dict.fromkeys(PRODUCT_MEASURES, PRODUCTS)
    tables["approval_lag_hours"] = f"({load_statement('approval_lags')})"
    actual = collect_rows(estimates.approx_fill_medians(spark, folder))
    assert [measure for measure, *_ in actual] == list(tables)
    for measure, value_count, null_count, median in actual:
        values = column(folder, measure, tables[measure])
        assert (value_count + null_count, null_count) == (
            len(values),
            values.count(None),
        )
        assert_near_quantile(median, values, 0.5)


def test_approx_lead_time_quantiles(spark, folder):
    lead_times = defaultdict(list)
    join_sql = f"({load_statement('delivered_orders')}) JOIN market_customers USING (customer_id)"
    for state, days in fetch_sql_rows(
        folder, f"SELECT customer_state, lead_time_dias FROM {join_sql}"
    ):
        if state is not None and days is not None:
            lead_times[state].append(days)
    actual = collect_rows(estimates.approx_lead_time_quantiles(spark, folder))
    assert sorted(row[:2] for row in actual) == [
        (s, p) for s in sorted(lead_times) for p in (50, 90, 99)
    ]
    for state, percentile, count, days in actual:
        assert count == len(lead_times[state])
        assert_near_quantile(days, lead_times[state], percentile / 100)


def test_approx_active_customers_matches_persisted_sketches(spark, folder, tmp_path):
    buyers = defaultdict(list)
    purchases_sql = (
        f"SELECT ano_mes, customer_unique_id FROM ({load_statement('purchases')})"
    )
    for month, buyer_id in fetch_sql_rows(folder, purchases_sql):
        buyers[np.datetime64(month)].append(buyer_id)

    def count_distinct_buyers(end, months: int) -> int:
        return len(
            {
                b
                for month in buyers
                if end - months < month <= end
                for b in buyers[month]
            }
        )

    actual = collect_rows(
        estimates.approx_active_customers(spark, folder, str(tmp_path))
    )
    assert [row[:2] for row in actual] == [
        (str(m), len(buyers[m])) for m in sorted(buyers)
    ]
    for month, _, *counts in actual:
        assert counts == approx_count(
            [count_distinct_buyers(np.datetime64(month), n) for n in (1, 3, 10_000)]
        )
    sketches_df = spark.read.parquet(str(tmp_path / "buyer_sketches"))
    assert collect_rows(estimates.estimate_active_buyers(sketches_df)) == actual


def assert_best_sellers(actual: list[tuple], units: dict[str, int]) -> None:
    total = sum(units.values())
    actual_products = {product for product, _, _ in actual}
    assert {
        product for product in units if units[product] * 1000 >= total
    } <= actual_products
    for product, estimate, total_units in actual:
        assert total_units == total
        assert units[product] >= 0.0008 * total
        assert abs(estimate - units[product]) <= 0.0002 * total


def test_approx_best_selling_products(spark, folder):
    units_sql = f"SELECT product_id, count(*) FROM {ITEMS} WHERE product_id IS NOT NULL GROUP BY 1"
    actual = collect_rows(estimates.approx_best_selling_products(spark, folder))
    assert_best_sellers(actual, dict(fetch_sql_rows(folder, units_sql)))


def test_best_sellers_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    product_id = (
        F.when(row_id % 1000 < 300, row_id % 1000).otherwise(row_id).cast("string")
    )
    items_df = spark.range(400_000, numPartitions=5).withColumn(
        "product_id", product_id
    )
    market = Marketplace(
        {ITEMS: items_df.withColumns({"price": row_id, "freight_value": row_id})}
    )
    actual = collect_rows(estimates.approx_best_selling_products(spark, market))
    assert len(actual) == 300
    assert_best_sellers(
        actual, dict(collect_rows(items_df.groupBy("product_id").count()))
    )
