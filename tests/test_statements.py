"""Test that each exact query matches its reference SQL and avoids forbidden physical plan nodes."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from quitanda import Marketplace, Rules
from quitanda.plans.reports import REPORTS
from quitanda.registry import find_queries
from quitanda.schemas import SCHEMAS
from quitanda.statements import load_statement
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    sample_folder,
    fetch_sql_rows,
    write_tables,
)

QUERIES = find_queries()

# Sketches and ML models have no exact expected result. Their own test modules check error bounds.
APPROXIMATE_QUERIES = {
    name
    for name, query in QUERIES.items()
    if query.__module__.startswith(("quitanda.models", "quitanda.analytics.estimates"))
} - {"freight_cost_model"}
# Surrogate key values are arbitrary, so test_star_schema.py compares the other columns with SQL.
APPROXIMATE_QUERIES.add("publish_star_schema")
ORDERED_QUERIES = {report.__name__ for report in REPORTS.values()} | {
    "orders_by_status",
    "orders_by_month",
    "category_ranking",
    "top_sellers",
}
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def compare(spark, name: str, folder: str, changes: dict[str, str]) -> None:
    session = spark.newSession()
    for key, value in changes.items():
        session.conf.set(key, value)
    result = QUERIES[name](session, folder)
    assert_matches_sql(
        result, folder, load_statement(name), ordered=name in ORDERED_QUERIES
    )
    plan = get_physical_plan(result)
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_folder, empty_folder):
    """Run the selected comparisons concurrently, since each is too small to use all cores."""
    inputs = {
        "sample": (sample_folder("sf0.01"), {}),
        "odd_as_if_huge": (odd_folder, LARGE_DATA_CONF),
        "empty": (empty_folder, {}),
    }
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (n, tables): pool.submit(compare, spark, n, *inputs[tables])
        for n, tables in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd_as_if_huge", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name",
    [
        "clean_orders",
        "daily_revenue_trend",
        "late_delivery_causes",
        "quarantine_orders",
        "refresh_delivery_report",
        "stream_complaint_reasons",
        "stream_overdue_orders",
    ],
)
def test_day_first_timestamps_produce_same_result(spark, tmp_path, name):
    def to_day_first(value):
        if not isinstance(value, str):
            return value
        return re.sub(r"^(\d{4})-(\d\d)-(\d\d) ", r"\3.\2.\1 ", value)

    folder = sample_folder("sf0.001")
    tables = {
        table: [
            tuple(map(to_day_first, row))
            for row in fetch_sql_rows(folder, f"FROM {table}")
        ]
        for table in SCHEMAS
    }
    rules = Rules(time_format="dd.MM.yyyy HH:mm:ss")
    market = Marketplace.from_parquet(spark, write_tables(tmp_path, tables), rules)
    assert_matches_sql(QUERIES[name](spark, market), folder, load_statement(name))


def test_unknown_statement_raises_lookup_error():
    with pytest.raises(LookupError, match="no_such_query"):
        load_statement("no_such_query")
