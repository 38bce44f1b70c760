"""Test that persisted tables stay consistent after out-of-order updates and interrupted jobs."""

from __future__ import annotations

from datetime import datetime

import pytest

from quitanda import Marketplace
from quitanda.analytics.audits import validate_orders
from quitanda.analytics.revenue import order_facts
from quitanda.incremental.delivery_report import DeliveryReport
from quitanda.incremental.orders import OrderTable, split_into_batches, upsert_orders
from quitanda.schemas import ORDERS, PURCHASED_AT, SCHEMAS, UPDATES
from quitanda.sources import files, versioned
from quitanda.sources.parquet import store
from quitanda.sources.versioned import VersionedTable
from quitanda.statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    stopping_once,
)


def orders(spark, purchase_times: dict[str, str | None]):
    rows = [
        {"order_id": order_id, PURCHASED_AT: ts}
        for order_id, ts in purchase_times.items()
    ]
    return spark.createDataFrame(rows, SCHEMAS[ORDERS].ddl)


def make_order_update(
    spark, update_id: int, day: int, order_id: str, purchased_at: str | None
):
    row = {
        "update_id": update_id,
        "updated_at": datetime(2018, 10, day),
        "order_id": order_id,
    }
    return spark.createDataFrame(
        [{**row, PURCHASED_AT: purchased_at}], SCHEMAS[UPDATES].ddl
    )


JUNE, JULY, AUGUST = (f"2018-{month:02d}-15 12:00:00" for month in (6, 7, 8))


def test_merge_handles_out_of_order_and_replayed_batches(spark, odd_folder, tmp_path):
    raw = Marketplace.from_parquet(spark, odd_folder).raw
    table = OrderTable(spark, str(tmp_path))
    table.start(raw[ORDERS])
    batches = split_into_batches(raw[UPDATES], 4)
    assert sum(batch.count() for batch in batches) == raw[UPDATES].count()
    for batch in reversed(batches):
        table.merge(batch)
    version = table.stored.version
    table.start(raw[ORDERS])
    table.merge(batches[1])
    assert table.stored.version == version
    assert_matches_sql(table.read(), odd_folder, load_statement("upsert_orders"))


def test_interrupted_merge_is_atomic_and_retryable(spark, odd_folder, tmp_path):
    with stopping_once(files, "publish_text", call=2), pytest.raises(
        Exception, match="stopped"
    ):
        upsert_orders(spark, odd_folder, str(tmp_path))
    table = OrderTable(spark, str(tmp_path / "orders"))
    assert_matches_sql(table.read(), odd_folder, f"FROM {ORDERS}")
    assert len(table.stored.unused_folders()) == 1
    rerun_df = upsert_orders(spark, odd_folder, str(tmp_path), batches=2)
    assert_matches_sql(rerun_df, odd_folder, load_statement("upsert_orders"))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = OrderTable(spark, str(tmp_path))
    table.start(orders(spark, {"a": JUNE, "b": JULY, "c": None}))
    before = table.stored.parts
    table.merge(make_order_update(spark, 1, 5, "b", AUGUST))
    table.merge(make_order_update(spark, 2, 4, "b", JUNE))
    after = table.stored.parts
    assert set(after) == {"2018-06", "2018-08", "undated"}
    assert all(after[month] == before[month] for month in ("2018-06", "undated"))
    assert (
        dict(collect_rows(table.read().select("order_id", PURCHASED_AT)))["b"] == AUGUST
    )


def test_refresh_drops_empty_partitions_and_preserves_unaffected_files(spark, tmp_path):
    snapshot_df = orders(spark, {"a": JUNE, "b": JULY})
    update_df = make_order_update(spark, 1, 5, "b", AUGUST)
    report = DeliveryReport(spark, str(tmp_path))
    report.start(snapshot_df)
    june_partition = report.stored.parts["2018-06"]
    for _ in range(2):
        assert report.refresh(snapshot_df, update_df) == ["2018-07", "2018-08"]
        assert report.stored.parts["2018-06"] == june_partition
        assert sorted(collect_rows(report.stored.read())) == [
            ("2018-06", 1, 0, 0, False),
            ("2018-08", 1, 0, 0, True),
        ]


def test_refresh_removes_order_from_partition_assigned_by_earlier_update(
    spark, tmp_path
):
    snapshot_df = orders(spark, {"a": JUNE})
    first_update_df = make_order_update(spark, 1, 5, "a", JULY)
    report = DeliveryReport(spark, str(tmp_path))
    report.start(snapshot_df)
    report.refresh(snapshot_df, first_update_df)
    report.refresh(
        snapshot_df, first_update_df.union(make_order_update(spark, 2, 6, "a", AUGUST))
    )
    assert collect_rows(report.stored.read()) == [("2018-08", 1, 0, 0, True)]


def test_incremental_refresh_matches_full_rebuild_including_flags(spark, tmp_path):
    snapshot_df = orders(spark, {"a": JUNE, "b": JULY})
    first_update_df = make_order_update(spark, 1, 5, "a", JULY)
    all_updates_df = first_update_df.union(make_order_update(spark, 2, 6, "a", AUGUST))
    for name, feeds in {
        "twice": (first_update_df, all_updates_df),
        "fresh": (all_updates_df,),
    }.items():
        report = DeliveryReport(spark, str(tmp_path / name))
        report.start(snapshot_df)
        for feed in feeds:
            report.refresh(snapshot_df, feed)
        assert sorted(collect_rows(report.stored.read())) == [
            ("2018-07", 1, 0, 0, False),
            ("2018-08", 1, 0, 0, True),
        ]


def test_snapshot_isolation_and_write_conflict_detection(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.overwrite(spark.range(3))
    snapshot_df = table.read()
    concurrent_writer = VersionedTable(spark, str(tmp_path))
    table.append(spark.range(2))
    with pytest.raises(FileExistsError):
        concurrent_writer.overwrite(spark.range(9))
    assert snapshot_df.count() == 3
    assert VersionedTable(spark, str(tmp_path)).read().count() == 5


def test_resolves_latest_version_across_manifest_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_MANIFESTS_PER_FOLDER", 2)
    for _ in range(3):
        VersionedTable(spark, str(tmp_path)).append(spark.range(1))
    # Simulate a writer interrupted just before writing the first manifest in a new folder.
    (tmp_path / "versions" / "000000002").mkdir()
    table = VersionedTable(spark, str(tmp_path))
    assert (table.version, table.read().count()) == (3, 3)


def test_job_overwrites_only_tables_it_owns(spark, tmp_path):
    owned_path = str(tmp_path / "own")
    foreign_path = str(tmp_path / "other")
    with pytest.raises(Exception, match="out of order"):
        store(
            spark.range(1).where("raise_error('out of order') IS NULL"),
            owned_path,
            "test",
        )
    (tmp_path / "own").mkdir(exist_ok=True)
    (tmp_path / "own" / "part-of-a-stopped-run").touch()
    assert store(spark.range(2), owned_path, "test").count() == 2

    spark.range(3).write.parquet(foreign_path)
    with pytest.raises(FileExistsError):
        store(spark.range(2), foreign_path, "test")
    assert spark.read.parquet(foreign_path).count() == 3


def test_order_facts_are_overwritten_on_rerun_and_partitioned_by_month(
    spark, odd_folder, tmp_path
):
    order_facts(spark, odd_folder, str(tmp_path))
    facts_df = order_facts(spark, odd_folder, str(tmp_path))
    assert_matches_sql(facts_df, odd_folder, load_statement("order_facts"))
    partition_df = spark.read.parquet(str(tmp_path / "order_facts" / "ano_mes=2017-10"))
    assert partition_df.count() == facts_df.where("ano_mes = '2017-10'").count() > 0


def test_every_order_is_either_accepted_or_quarantined_intact(
    spark, odd_folder, tmp_path
):
    market = Marketplace.from_parquet(spark, odd_folder)
    valid_df, quarantined_df = validate_orders(
        market.raw[ORDERS], str(tmp_path), market.rules
    )
    assert valid_df.count() > 0 and quarantined_df.count() > 0
    combined_df = valid_df.unionByName(quarantined_df.drop("broken_rules"))
    assert_same_rows(collect_rows(combined_df), collect_rows(market.raw[ORDERS]))
