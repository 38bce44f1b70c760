"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import os

import pytest

from quitanda import InputError, Marketplace
from quitanda.registry import find_queries
from quitanda.schemas import CUSTOMERS, ORDERS, PAYMENTS, REVIEWS, UPDATES
from quitanda.session import settings
from quitanda.sources import files
from quitanda.sources.versioned import VersionedTable
from quitanda.statements import load_statement
from quitanda.streaming import runtime
from quitanda.streaming.orders import read_tracked_orders, start_order_tracking
from quitanda.streaming.payments import stream_payment_mix
from quitanda.streaming.reviews import stream_ingest_reviews
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    add_file,
    make_arrow_table,
    assert_matches_sql,
    get_physical_plan,
    recording,
    collect_rows,
    stopping_once,
    write_tables,
)

TABLES = make_edge_case_tables()
STREAMED_TABLES = {
    "stream_payment_mix": [PAYMENTS],
    "stream_monthly_revenue": [PAYMENTS],
    "stream_daily_orders": [ORDERS],
    "stream_overdue_orders": [UPDATES],
    "stream_complaint_reasons": [REVIEWS],
    "stream_score_by_lateness": [ORDERS, REVIEWS],
}


def write_input_batch(
    folder, tables: list[str], batch_index: int, deliveries: int = 3
) -> None:
    """Append one batch to each table. Rows are unordered, so every batch has late-arriving data."""
    for name in tables:
        add_file(
            folder, name, make_arrow_table(name, TABLES[name][batch_index::deliveries])
        )


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_up_to_date_after_each_batch_despite_failures(spark, tmp_path, name):
    query = find_queries()[name]
    streamed = STREAMED_TABLES[name]
    state_dir = str(tmp_path / "state")
    source = write_tables(
        tmp_path / "in", {t: TABLES[t] for t in TABLES if t not in streamed}
    )

    write_input_batch(source, streamed, 0)
    assert_matches_sql(query(spark, source, state_dir), source, load_statement(name))

    # Inject one failure just before the job publishes a batch, and one just after.
    for batch_index, fail_after in ((1, False), (2, True)):
        write_input_batch(source, streamed, batch_index)
        with stopping_once(files, "publish_text", after=fail_after):
            with pytest.raises(Exception, match="stopped"):
                query(spark, source, state_dir)
        assert_matches_sql(
            query(spark, source, state_dir), source, load_statement(name)
        )

    # Orders must be unique, but rows of the other tables may be redelivered.
    write_input_batch(source, [table for table in streamed if table != ORDERS], 0)
    assert_matches_sql(query(spark, source, state_dir), source, load_statement(name))


@pytest.mark.parametrize(
    "name, static, column",
    [
        ("stream_monthly_revenue", ORDERS, "ano_mes"),
        ("stream_daily_orders", CUSTOMERS, "estado"),
    ],
)
def test_static_side_is_read_once_and_not_shuffled_per_batch(
    spark, tmp_path, monkeypatch, name, static, column
):
    source = write_tables(tmp_path, TABLES, files=3)
    monkeypatch.setattr("quitanda.sources.parquet._BATCH_BYTES_PER_CORE", 1)
    with settings(spark, LARGE_DATA_CONF), recording(
        VersionedTable, "overwrite"
    ) as writes:
        assert_matches_sql(
            find_queries()[name](spark, source), source, load_statement(name)
        )

    plans = [get_physical_plan(args[1]) for args, _ in writes]
    joins = [plan.partition("Join")[2].splitlines() for plan in plans if "Join" in plan]
    assert len(joins) == 3 and f"{static}.parquet" not in "".join(plans)
    for lines in joins:
        # The plan lists the join's micro-batch side first, prefixed by colons, then the static side.
        static_side = [
            line for line in lines[1:] if line.index("-") >= lines[1].index("-")
        ]
        static_side = [
            line for line in static_side if line[lines[1].index("-") - 1] != ":"
        ]
        assert "Scan ExistingRDD" in static_side[-1] and column in static_side[-1]
        assert "Exchange" not in "".join(static_side)


def test_ingest_deduplicates_across_runs_and_quarantines_invalid_rows(spark, tmp_path):
    source = write_tables(tmp_path / "in", {})
    state_dir = tmp_path / "state"
    for batch_index in (0, 1, 0, 2):
        write_input_batch(source, [REVIEWS], batch_index)
        stream_ingest_reviews(spark, source, str(state_dir))

    # Delete the last batch's commit marker to simulate a failure before the commit.
    for marker in state_dir.glob("checkpoint/*/commits/*3*"):
        marker.unlink()
    accepted = stream_ingest_reviews(spark, source, str(state_dir))
    assert_matches_sql(accepted, source, load_statement("stream_ingest_reviews"))
    invalid_predicate = (
        "order_id IS NULL OR coalesce(review_score, 0) NOT BETWEEN 1 AND 5"
    )
    quarantined = spark.read.parquet(str(state_dir / "quarantine")).drop("problem")
    assert_matches_sql(quarantined, source, f"FROM {REVIEWS} WHERE {invalid_predicate}")


def test_running_query_output_is_readable_and_compacted(spark, tmp_path):
    source = write_tables(tmp_path / "in", {})
    state_dir = str(tmp_path / "state")
    updates = Marketplace.from_parquet(spark, source).stream(UPDATES)
    original_conf = spark.conf.getAll
    query = start_order_tracking(
        updates, state_dir, interval="100 milliseconds", most_parts=2
    )
    try:
        assert spark.conf.getAll == original_conf
        for batch_index in range(4):
            write_input_batch(source, [UPDATES], batch_index, deliveries=4)
            query.processAllAvailable()
            tracked = read_tracked_orders(spark, state_dir)
            assert_matches_sql(tracked, source, load_statement("stream_overdue_orders"))
            assert len({file.rpartition("/")[0] for file in tracked.inputFiles()}) <= 2
    finally:
        query.stop()


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    source = write_tables(tmp_path / "in", TABLES)
    state_dir = str(tmp_path / "state")
    stream_payment_mix(spark, source, state_dir)
    write_input_batch(source, [PAYMENTS], 0)
    os.utime(max((tmp_path / "in" / f"{PAYMENTS}.parquet").iterdir()), (1e9, 1e9))
    assert_matches_sql(
        stream_payment_mix(spark, source, state_dir),
        source,
        load_statement("payment_mix"),
    )


def test_pre_aggregate_reduces_hot_key_to_one_row_per_task(spark):
    rows = [("hot", 1), ("hot", None), (None, 2), ("cold", None)] * 500
    df = spark.createDataFrame(rows, "key string, amount int").coalesce(1)
    aggregated = collect_rows(runtime.pre_aggregate(df, ["key"], ["amount"]))
    assert sorted(aggregated, key=str) == [("cold", None), ("hot", 500), (None, 1000)]


def test_missing_source_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match=REVIEWS):
        stream_ingest_reviews(spark, tmp_path)
