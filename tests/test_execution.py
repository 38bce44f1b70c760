"""Test scans, shuffles, working directories and concurrent job execution."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from quitanda.operators import joins
from quitanda.plans import reports
from quitanda.registry import find_queries
from quitanda.session import (
    run_concurrently,
    settings,
    get_shared_folder,
    new_temp_path,
)
from tests.support import get_physical_plan, recording, sample_folder

LARGE_SCALE_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}


def get_query_plan(spark, name: str) -> str:
    with settings(spark, LARGE_SCALE_PLAN_CONF):
        result_df = find_queries()[name](spark, sample_folder("sf0.001"))
        return get_physical_plan(result_df)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("monthly_revenue", {"order_id", "order_purchase_timestamp", "payment_value"}),
        ("review_score_distribution", {"review_score"}),
        ("orders_by_state", {"customer_id", "customer_state"}),
        ("high_freight_share", {"price", "freight_value"}),
        ("product_categories", {"product_id", "product_category_name"}),
    ],
)
def test_column_pruning(spark, name, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(spark, name))
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("monthly_revenue", "LessThan(order_purchase_timestamp,2018-09-01)"),
        (
            "daily_revenue_trend",
            "GreaterThanOrEqual(order_purchase_timestamp,2016-12-26)",
        ),
        ("delivery_performance", "EqualTo(order_status,delivered)"),
        ("credit_instalment_split", "EqualTo(payment_type,credit_card)"),
        ("complaint_reasons", "EqualTo(review_score,1)"),
    ],
)
def test_predicate_pushdown(spark, name, pushed):
    assert pushed in get_query_plan(spark, name)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("delivered_orders", 0),
        ("classify_complaints", 0),
        ("payment_reconciliation", 1),
        ("paid_orders", 2),
    ],
)
def test_no_redundant_shuffles(spark, name, shuffles):
    assert get_query_plan(spark, name).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name", [report.__name__ for report in reports.REPORTS.values()]
)
def test_reports_respect_broadcast_threshold(spark, name):
    assert "Broadcast" not in get_query_plan(spark, name)


def count_table_scans(table: str, plan: str) -> int:
    return len(re.findall(rf"FileScan parquet .*/{table}\.parquet", plan))


def test_all_reports_reuse_scans_and_joins(spark):
    with settings(
        spark, {**LARGE_SCALE_PLAN_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        assert (
            count_table_scans("order_payments", get_query_plan(spark, "gmv_summary"))
            == 1
        )
        with recording(reports, "checkpointed") as checkpoint_calls:
            plans = get_query_plan(spark, "all_reports")
        plans += "".join(get_physical_plan(df) for (df,), _ in checkpoint_calls)
    assert count_table_scans("order_payments", plans) == 2
    assert len(re.findall(r"Join \[customer_id", plans)) == 1


def test_hot_key_detection_samples_once_and_finds_all_keys(spark):
    facts_df = spark.range(400 * 60).selectExpr("id % 400 AS key")
    conf = {
        **LARGE_SCALE_PLAN_CONF,
        joins.HOT_KEY_ROWS: "10",
        "spark.sql.shuffle.partitions": "250",
    }
    with settings(spark, conf), recording(joins, "_sample_hot_values") as sample_calls:
        hot_keys = [joins.HotKeys.find(facts_df, "key") for _ in range(2)]
    assert (
        len(sample_calls) == 1
        and hot_keys[0] == hot_keys[1]
        and len(hot_keys[0].values) == 400
    )


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_temp_path(spark, "test")
    second = new_temp_path(spark, "test")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[2]"])
def test_checkpoint_dir_is_required_outside_local_mode(master):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    if master == "local[2]":
        assert get_shared_folder(session)
        return
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(session) == "hdfs:///shared"


def test_concurrent_jobs_inherit_job_group_and_propagate_errors(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        results = run_concurrently(
            spark, {"a": lambda: context.getLocalProperty("spark.jobGroup.id")}
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert results == {"a": "nightly"}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})
