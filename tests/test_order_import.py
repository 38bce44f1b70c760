"""Test importing order CSVs with inconsistent line endings, field counts and timestamp formats."""

from __future__ import annotations

import csv
from datetime import datetime

import pytest

from quitanda import Marketplace, Rules
from quitanda.plans.ingestion import import_orders
from quitanda.plans.reports import delivery_performance
from quitanda.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_AT,
    ORDER_COLUMNS,
    ORDERS,
    SCHEMAS,
)
from quitanda.session import settings
from quitanda.sources.csv import read_csv
from tests.support import collect_rows, sample_folder, fetch_sql_rows, write_tables
from tests.test_csv import block_size_conf

TIME_FORMATS = {
    APPROVED_AT: "MM/dd/yyyy HH:mm:ss",
    DELIVERED_AT: "dd/MM/yyyy HH:mm",
    ESTIMATED_AT: "yyyy-MM-dd",
}


@pytest.mark.parametrize(
    "changes", [{}, block_size_conf(100_000)], ids=["whole", "in blocks"]
)
def test_mixed_line_endings_do_not_change_delivery_report(spark, tmp_path, changes):
    folder = sample_folder("sf0.01")
    with (tmp_path / "orders.csv").open("w", newline="") as file:
        for index, row in enumerate(
            [ORDER_COLUMNS, *fetch_sql_rows(folder, f"FROM {ORDERS}")]
        ):
            csv.writer(file, lineterminator="\r\n" if index % 3 else "\n").writerow(row)
    with settings(spark, changes):
        market = Marketplace({ORDERS: read_csv(spark, str(tmp_path), SCHEMAS[ORDERS])})
        actual = collect_rows(delivery_performance(spark, market))
    assert (
        actual == collect_rows(delivery_performance(spark, folder)) and actual[0][2] > 0
    )


def test_timestamps_are_parsed_with_per_column_formats(spark, tmp_path):
    records = [
        ",".join(ORDER_COLUMNS),
        "a,c,delivered,2018-03-01 09:00:05,03/02/2018 10:00:07,,07/03/2018 10:15,2017-10-15",
        "b,NA,,07/03/2018 10:15,13/02/2018 10:00:07,x,30/02/2018 10:15,2018-03-09 00:00:00",
        "c,,,,,, 07/03/2018 10:15,0000-01-01",
        "d",
    ]
    (tmp_path / "orders.csv").write_text("\n".join(records))
    timestamps = [
        (2018, 3, 1, 9, 0, 5),
        (2018, 3, 2, 10, 0, 7),
        None,
        (2018, 3, 7, 10, 15),
    ]
    # This midnight falls in a daylight saving time gap in the session time zone.
    timestamps.append((2017, 10, 15))
    assert collect_rows(import_orders(spark, str(tmp_path), TIME_FORMATS)) == [
        ("a", "c", "delivered", *(parts and datetime(*parts) for parts in timestamps)),
        *((order_id, *[None] * 7) for order_id in "bcd"),
    ]


def test_rules_accept_per_column_timestamp_formats(spark, tmp_path):
    order = {"order_id": "a", "order_status": "delivered"}
    order |= {DELIVERED_AT: "07/03/2018 10:15", ESTIMATED_AT: "2018-03-04"}
    rules = Rules.from_mapping({"time_format": TIME_FORMATS})
    market = Marketplace.from_parquet(
        spark, write_tables(tmp_path, {ORDERS: [order]}), rules
    )
    assert collect_rows(delivery_performance(spark, market)) == [(1, 0, 1, 100.0, 3.0)]
    with pytest.raises(ValueError, match="delivered is none of the time columns"):
        Rules(time_format={"delivered": "yyyy"})
