"""Test the scalable operators against simple reference implementations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quitanda.operators.joins import (
    HotKeys,
    is_broadcastable,
    join_dimension,
    tiled_join,
)
from quitanda.operators.ordering import Neighbour, SortedGroups, Sum, row_number
from quitanda.operators.quantiles import column_medians, median, quantiles
from quitanda.session import settings
from quitanda.sources.parquet import materialize
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "12"}):
        yield


def largest_partition_share(df) -> float:
    sizes = [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_facts(spark):
    """Build a fact table with one third identical rows, one sixth null keys and a few unmatched keys."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id % 2000)
    return spark.range(6000, numPartitions=48).select(
        key.alias("key"), (key * 2).alias("fact")
    )


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, as_if_huge, how):
    facts = make_skewed_facts(spark)
    dimension = spark.range(-50, 1900).select(
        F.nullif("id", F.lit(-1)).alias("key"), "id"
    )
    unsalted = facts.join(dimension, "key", how)
    salted = join_dimension(facts, dimension, "key", how)
    assert salted.columns == unsalted.columns
    assert_same_rows(collect_rows(salted), collect_rows(unsalted))
    assert largest_partition_share(unsalted) > 1 / 3
    assert largest_partition_share(salted) < 1 / 6


def test_results_are_unchanged_after_shuffle_file_loss(spark, as_if_huge):
    facts = make_skewed_facts(spark)
    dimension = spark.range(1900).toDF("key")
    ranked = SortedGroups.of(facts, ["key"], ["fact"]).with_columns(place=row_number())
    results = [join_dimension(facts, dimension, "key"), ranked.rows()]
    rows_before = [collect_rows(result) for result in results]

    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for result, expected in zip(results, rows_before):
        assert_same_rows(collect_rows(result), expected)


def test_uniformly_distributed_keys_are_not_salted(spark, as_if_huge):
    assert HotKeys.find(spark.range(5000), "id").splits == 1
    assert (
        HotKeys.find(spark.range(5000).withColumn("id", F.col("id") % 100), "id").splits
        == 1
    )


def test_only_a_table_within_the_threshold_is_broadcast(spark):
    dimension = materialize(spark.range(2000).toDF("key"), "dimension")
    for threshold, should_broadcast in (("1MB", True), ("1KB", False)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            joined = join_dimension(make_skewed_facts(spark), dimension, "key")
            assert is_broadcastable(dimension) == should_broadcast
            assert (
                "BroadcastHashJoin" in get_physical_plan(joined)
            ) == should_broadcast


def test_tiled_join_distributes_single_key_across_partitions(spark, as_if_huge):
    left = spark.range(40).select(
        (F.col("id") % 2).alias("key"), F.lit(9000).alias("n"), "id"
    )
    right = (
        spark.range(9000)
        .select(F.floor(F.col("id") / 9000), "id")
        .toDF("key", "right_id")
    )
    tiled = tiled_join(left, right.withColumn("n", F.lit(9000)), "key", "n")
    assert tiled.exceptAll(left.join(right, "key")).isEmpty()
    assert tiled.count() == 20 * 9000
    assert largest_partition_share(tiled) < 1 / 4


def test_quantiles_are_exact_for_edge_case_values(spark):
    rng = random.Random(0)
    groups = {
        "one": [7.5],
        "two": [1.0, 2.0],
        "zeros": [0.0, -0.0, 0.0, -1.0, 5e-324, -5e-324],
        "hot": [3.0] * 500 + [rng.uniform(0, 6) for _ in range(1000)],
        "narrow": [1e9 + rng.random() for _ in range(1001)],
        "wide": [
            rng.choice((-1, 1)) * 10 ** rng.uniform(-300, 300) for _ in range(1000)
        ],
        None: [float(rng.randrange(-5, 5)) for _ in range(100)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    df = spark.createDataFrame(
        [*rows, ("no values", None)], "name string, value double"
    )
    probabilities = {"least": 0.0, "q10": 0.1, "half": 0.5, "q90": 0.9, "most": 1.0}
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        collect_rows(quantiles(df, "value", probabilities, by=["name"])), expected
    )


def test_median_of_all_null_column_is_null(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "empty int, filled int")
    assert collect_rows(median(df, "empty")) == [(0, None)]
    assert collect_rows(column_medians(df, df.columns)) == [(None, 1.5)]


def test_median_scans_input_once(spark):
    result = median(materialize(spark.range(1001), "numbers"), "id")
    assert collect_rows(result) == [(1001, 500.0)]
    final_plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize("by", [["key"], []])
def test_sorted_groups_match_window_functions_and_reduce_skew(spark, as_if_huge, by):
    rng = random.Random(1)
    keys = (
        ["hot"] * 1500 + [None] * 600 + [f"k{rng.randrange(200)}" for _ in range(900)]
    )
    rows = [
        (key, rng.random(), rng.randrange(-9, 9), rng.choice((None, "x")))
        for key in keys
    ]
    df = spark.createDataFrame(
        rows, "key string, time double, amount long, note string"
    )
    groups = SortedGroups.of(df, by, [F.desc("time")]).with_columns(
        place=row_number(),
        so_far=Sum("amount"),
        whole=Sum("amount", "group"),
        before=Neighbour(["note"]),
    )
    actual = groups.where(F.col("place") % 700 < 2).with_columns(
        after=Neighbour(["place"], "next")
    )

    window = Window.partitionBy(*by).orderBy(F.desc("time"))
    windowed = df.withColumns(
        {
            "place": F.row_number().over(window),
            "so_far": F.sum("amount").over(window),
            "whole": F.sum("amount").over(Window.partitionBy(*by)),
            "before": F.lag(F.struct("note")).over(window),
        }
    )
    expected = windowed.where(F.col("place") % 700 < 2)
    expected = expected.withColumn("after", F.lead(F.struct("place")).over(window))
    assert_same_rows(collect_rows(groups.rows()), collect_rows(windowed))
    assert_same_rows(collect_rows(actual.rows()), collect_rows(expected))
    assert largest_partition_share(windowed.where(F.col("place") > 0)) >= 1 / 2
    assert largest_partition_share(groups.rows().where(F.col("place") > 0)) < 1 / 3
