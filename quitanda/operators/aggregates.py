"""Aggregation helpers for reports: frequencies, shares, rankings, calendars and summary rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.functions import ColumnOrName, as_column, named
from quitanda.functions.numbers import rounded_percent


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine one-row aggregates with different columns into a single row, without a join."""
    combined = union_by_name(aggregates)
    return combined.agg(*(F.max(named(name)).alias(name) for name in combined.columns))


def value_counts(
    df: DataFrame, value: ColumnOrName, label_col: str, count_col: str
) -> DataFrame:
    """Count occurrences of each non-null value, as the columns ``label_col`` and ``count_col``."""
    values = df.select(as_column(value).alias(label_col)).where(
        F.col(label_col).isNotNull()
    )
    return values.groupBy(label_col).agg(F.count("*").alias(count_col))


def grand_total(measure: ColumnOrName) -> Column:
    """Sum a measure over all rows. Runs in a single partition, so use it on report tables only."""
    return F.sum(measure).over(Window.partitionBy())


def share_of_total(measure: ColumnOrName) -> Column:
    """Return a report row's integer measure as a rounded percentage of the grand total."""
    return rounded_percent(measure, grand_total(measure))


def sort_descending(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by ``measure`` descending, breaking ties by ``key`` for a deterministic order."""
    return df.orderBy(named(measure).desc(), key)


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """Return the ``k`` rows with the largest measure. Each task keeps only its local top ``k``."""
    return sort_descending(df, measure, key).limit(k)


def calendar_days(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(date_col)
    )
