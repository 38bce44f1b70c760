"""Tests for the analytics queries on a small marketplace dataset, against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from quitanda.registry import find_queries
from quitanda.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TRANSLATION,
    UPDATES,
)
from tests.support import assert_same_rows, collect_rows, write_tables


def at(time: str | None) -> str | None:
    """Expand ``MM-DD [HH:MM:SS]`` to a 2018 timestamp string, defaulting to midnight."""
    return time and f"2018-{time} 00:00:00"[:19]


def order(
    order_id: str, customer_id: str | None, status: str | None, *timestamps: str | None
) -> tuple:
    return (order_id, customer_id, status, *map(at, timestamps))


def update(update_id: int, day: int, order_id: str | None, status: str | None) -> dict:
    row = {"update_id": update_id, "updated_at": datetime(2018, 10, day)}
    return {**row, "order_id": order_id, "order_status": status}


TABLES = {
    CUSTOMERS: [
        ("c1", "ana", None, "santos", "SP"),
        ("c2", "ana", None, "Santos", "SP"),
        ("c3", "bia", None, None, "RJ"),
        ("c4", "caio", None, None, None),
        ("c5", None, None, None, "sp "),
    ],
    # Timestamps: purchase, approval, carrier handoff, delivery and estimated delivery.
    ORDERS: [
        # Delivered exactly one day late; shipped exactly at the shipping deadline.
        order("o1", "c1", "delivered", "01-10", "01-10", "01-12", "01-21", "01-20"),
        # Delivered three days late; shipped one second after the shipping deadline.
        order(
            "o2",
            "c3",
            "delivered",
            "01-31 23:59:59",
            None,
            "02-02 00:00:01",
            "02-08",
            "02-05",
        ),
        # Delivered one second before it would count as late.
        order(
            "o3", "c2", "delivered", "02-01", "02-01", None, "02-05 23:59:59", "02-05"
        ),
        order("o4", "c2", "delivered", "04-01", None, None, "04-15", "04-10"),
        order("o5", "c4", "canceled", "04-01", "04-02", None, None, "04-10"),
        order("o6", "c5", None, "04-03", None, None, None, None),
        order("o7", None, "shipped", None, None, None, None, None),
    ],
    PAYMENTS: [
        ("o1", 1, "credit_card", 4, 10.0),
        ("o1", 1, "credit_card", 4, 10.0),
        ("o1", 2, None, 1, 10.0),
        ("o2", 1, "credit_card", 3, None),
        ("o3", 1, "credit_card", 1, 45.0),
        (None, 1, "credit_card", 9, 5.0),
    ],
    ITEMS: [
        ("o1", 1, "p1", "s1", at("01-11"), 8.0, 2.0),
        ("o1", 1, "p1", "s1", at("01-11"), 8.0, 2.0),
        ("o1", 2, None, "s2", at("01-12"), None, 5.0),
        ("o2", 1, "p1", None, at("02-02"), 4.0, 0.0),
        ("o3", 1, "p1", "s1", None, 0.0, 0.0),
        ("o3", 2, "p9", "s3", None, 0.0, -1.0),
        ("o4", 1, "p1", "s2", at("04-03"), 12.0, None),
    ],
    PRODUCTS: [{"product_id": "p1", "product_category_name": "livros"}],
    TRANSLATION: [(1, "livros", "books")],
    UPDATES: [
        update(1, 1, "o6", "approved"),
        update(1, 1, "o6", "approved"),
        update(9, 2, "o6", "approved"),
        update(4, 3, "o6", "approved"),
        update(3, 3, "o6", None),
        update(5, 4, None, "shipped"),
    ],
}

EXPECTED = {
    # When two spellings are equally frequent, the first in sort order is canonical.
    "code_variants": [
        (CUSTOMERS, "customer_city", "santos", 1, "Santos"),
        (CUSTOMERS, "customer_state", "sp ", 1, "SP"),
    ],
    "late_delivery_causes": [
        ("2018-01", "carrier", 1, 1.0),
        ("2018-01", "seller", 1, 3.0),
        ("2018-04", "unknown", 1, 5.0),
    ],
    "estimate_margins": [("SP", 3, 5), ("RJ", 1, 3)],
    "repeated_row_impact": [
        (PAYMENTS, 1, 80.0, 10.0, 12.5),
        (ITEMS, 1, 32.0, 8.0, 25.0),
    ],
    "order_funnel": [
        ("2018-01", 2, 2, 2, 2, 0),
        ("2018-02", 1, 1, 1, 1, 0),
        ("2018-04", 3, 2, 1, 1, 1),
    ],
    "returning_buyer_revenue": [
        ("2018-01", 2, 0, 30.0, 0.0, 0.0),
        ("2018-02", 1, 1, 45.0, 45.0, 100.0),
        ("2018-04", 2, 1, 0.0, 0.0, None),
    ],
    "seller_activity": [
        ("2018-01", 2, 2, 0, 0),
        ("2018-02", 2, 1, 1, 0),
        ("2018-04", 1, 0, 0, 1),
    ],
    # Ana and Caio tie on recency; Bia and Caio tie on frequency and monetary value.
    "customer_rfm": [
        ("ana", 0, 3, 75.0, 2, 4, 4),
        ("bia", 60, 1, 0.0, 1, 1, 1),
        ("caio", 0, 1, 0.0, 2, 1, 1),
    ],
    "revenue_cube": [
        (0, "2018-01", "SP", "credit_card", 2, 1, 20.0),
        (0, "2018-01", "SP", None, 1, 1, 10.0),
        (0, "2018-01", "RJ", "credit_card", 1, 1, 0.0),
        (0, "2018-02", "SP", "credit_card", 1, 1, 45.0),
        (1, "2018-01", "SP", None, 3, 1, 30.0),
        (1, "2018-01", "RJ", None, 1, 1, 0.0),
        (1, "2018-02", "SP", None, 1, 1, 45.0),
        (2, "2018-01", None, "credit_card", 3, 2, 20.0),
        (2, "2018-01", None, None, 1, 1, 10.0),
        (2, "2018-02", None, "credit_card", 1, 1, 45.0),
        (3, "2018-01", None, None, 4, 2, 30.0),
        (3, "2018-02", None, None, 1, 1, 45.0),
        (4, None, "SP", "credit_card", 3, 2, 65.0),
        (4, None, "SP", None, 1, 1, 10.0),
        (4, None, "RJ", "credit_card", 1, 1, 0.0),
        (5, None, "SP", None, 4, 2, 75.0),
        (5, None, "RJ", None, 1, 1, 0.0),
        (6, None, None, "credit_card", 4, 3, 65.0),
        (6, None, None, None, 1, 1, 10.0),
        (7, None, None, None, 5, 3, 75.0),
    ],
    # update_id breaks the tie between the two updates on 3 October.
    "order_status_history": [
        ("o6", 1, "approved", datetime(2018, 10, 1), datetime(2018, 10, 3), 2),
        ("o6", 2, None, datetime(2018, 10, 3), datetime(2018, 10, 3), 1),
        ("o6", 3, "approved", datetime(2018, 10, 3), None, 1),
    ],
    # Order o1 is allocated 20:5. Order o3 is split evenly because its allocation weights are zero.
    "allocate_payments": [
        ("s1", "books", 24.0 + 22.5, 16.0),
        ("s2", None, 6.0, 4.0),
        ("s3", None, 22.5, 0.0),
        (None, "books", 0.0, 0.0),
        (None, None, 5.0, 5.0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(collect_rows(find_queries()[name](spark, folder)), EXPECTED[name])


def test_backlog_changes_on_expected_dates(spark, folder):
    daily_rows = sorted(
        collect_rows(find_queries()["open_order_backlog"](spark, folder))
    )
    assert (len(daily_rows), daily_rows[0]) == (608, (date(2017, 1, 1), 0, 0))
    changes = [
        row
        for prev_row, row in zip(daily_rows, daily_rows[1:])
        if row[1:] != prev_row[1:]
    ]
    assert [(f"{day:%m-%d}", *counts) for day, *counts in changes] == [
        ("01-10", 1, 0),
        ("01-20", 1, 1),
        ("01-21", 0, 0),
        ("01-31", 1, 0),
        ("02-01", 2, 0),
        ("02-05", 1, 1),
        ("02-08", 0, 0),
        ("04-01", 1, 0),
        ("04-03", 2, 0),
        ("04-10", 2, 1),
        ("04-15", 1, 0),
    ]
