"""Exact medians and quantiles that never collect a group's values in one task.

Spark's ``median`` merges all distinct values of a group into one in-memory map. This module instead
counts each distinct value and sums the counts into narrow histogram buckets. The bucket totals
identify which bucket contains a target rank, and only that bucket's distinct values are sorted.
The plan is lazy and scans its input once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quitanda.functions import named

# Maps a group's value count to a zero-based index into its sorted values.
Rank = Callable[[Column], Column]

# Values in one bucket differ by less than 0.005%. The number of buckets depends on how many orders
# of magnitude the values span, not on the row count.
_BUCKETS_PER_DOUBLING = 2**14
# Offset that makes log2 of the smallest double positive, so a bucket ID has the sign of its values.
_LOWEST_EXPONENT = 1100


def _band(value: Column) -> Column:
    magnitude = (F.log2(F.abs(value)) + _LOWEST_EXPONENT) * _BUCKETS_PER_DOUBLING
    return F.coalesce(F.floor(F.signum(value) * magnitude), F.lit(0))


def count_preceding_rows(count_col: str, order_col: str, by: Sequence[str]) -> Column:
    """Return the cumulative count per group in a frequency table, excluding the current row."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(count_col).over(window) - F.col(count_col)


def contains_rank(rank: Column, offset_col: str, count_col: str) -> Column:
    """Return whether ``rank`` falls within the current row's range in a frequency table."""
    return (F.col(offset_col) <= rank) & (rank < F.col(offset_col) + F.col(count_col))


def interpolate(low: Column, high: Column, position: Column) -> Column:
    """Interpolate linearly between ``low`` and ``high`` by the fractional part of ``position``."""
    weight = position - F.floor(position)
    return F.when(low == high, low).otherwise(low * (1 - weight) + high * weight)


def order_statistics(
    df: DataFrame, value_col: str, ranks: Mapping[str, Rank], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's non-null ``value_count`` and its value at each rank.

    Groups with only null values are omitted. If ``by`` is empty, the result always has one row.
    """
    counts = (
        df.select(*by, F.col(value_col).alias("_value")).groupBy(*by, "_value").count()
    )
    # Mask the count of nulls. A filter would be pushed down to the scan and evaluate values twice.
    counts = counts.withColumn(
        "count", F.when(F.col("_value").isNotNull(), F.col("count"))
    )
    counts = counts.withColumn("_band", _band(F.col("_value")))
    target_ranks = {name: rank(F.col("_total")) for name, rank in ranks.items()}

    buckets = counts.groupBy(*by, "_band").agg(F.sum("count").alias("_in_band"))
    buckets = buckets.withColumns(
        {
            "_before_band": count_preceding_rows("_in_band", "_band", by),
            "_total": F.sum("_in_band").over(Window.partitionBy(*by)),
        }
    )
    has_rank = [
        contains_rank(rank, "_before_band", "_in_band")
        for rank in target_ranks.values()
    ]
    # Wrapping the join key in a struct makes the join null-safe.
    bucket_key = F.struct(*by, "_band").alias("_key")
    buckets = buckets.where(F.array_contains(F.array(*has_rank), True))
    buckets = buckets.select(bucket_key, "_before_band", "_total")

    candidates = counts.select("*", bucket_key).join(buckets, "_key")
    candidates = candidates.withColumn(
        "_before",
        F.col("_before_band") + count_preceding_rows("count", "_value", ["_key"]),
    )
    return candidates.groupBy(*by).agg(
        F.coalesce(F.max("_total"), F.lit(0)).alias("value_count"),
        *(
            F.max(
                F.when(contains_rank(rank, "_before", "count"), F.col("_value"))
            ).alias(name)
            for name, rank in target_ranks.items()
        ),
    )


def quantiles(
    df: DataFrame, value_col: str, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``value_count`` and one exact quantile per entry of ``levels``.

    Quantile q is the value at position q * (n - 1) of the sorted values, interpolated linearly.
    """
    ranks: dict[str, Rank] = {}
    for name, level in levels.items():
        ranks[f"{name}_low"] = lambda count, q=level: F.floor((count - 1) * q)
        ranks[f"{name}_high"] = lambda count, q=level: F.ceil((count - 1) * q)
    max_rank = F.col("value_count") - 1
    return order_statistics(df, value_col, ranks, by).select(
        *by,
        "value_count",
        *(
            interpolate(
                F.col(f"{name}_low"), F.col(f"{name}_high"), max_rank * level
            ).alias(name)
            for name, level in levels.items()
        ),
    )


def median(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ``value_count`` and exact ``median`` (mean of the two middle values)."""
    return quantiles(df, value_col, {"median": 0.5}, by)


def unpivot_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to (``measure``, ``value``) rows for single-pass aggregation."""
    numeric_df = df.select(*(named(name).cast("double") for name in columns))
    return numeric_df.unpivot([], None, "measure", "value")


def column_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row with the exact median of each column, or null if the column has no values."""
    medians = median(unpivot_measures(df, columns), "value", by=["measure"])
    return medians.agg(
        *(
            F.max(F.when(F.col("measure") == name, F.col("median"))).alias(name)
            for name in columns
        )
    )
