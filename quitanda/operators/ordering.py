"""Window functions over groups that may be too large for one task.

A Spark window sends each group to one task. This module instead range-partitions the rows into
sorted slices of similar size, regardless of group boundaries. Windows are evaluated per slice, and
the few groups that span a slice boundary are corrected using aggregates from their other slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quitanda.functions import ColumnOrName
from quitanda.session import checkpointed

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class Sum:
    """A running sum (including the current row) or group total of a non-null value."""

    value: ColumnOrName
    span: Literal["running", "group"] = "running"

    def of_slice(self) -> Column:
        return F.sum(self.value)

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(self._frame(window)) - summary

    def of_row(self, carry: Column, window: WindowSpec) -> Column:
        return F.sum(self.value).over(self._frame(window)) + F.coalesce(carry, F.lit(0))

    def _frame(self, window: WindowSpec) -> WindowSpec:
        end = Window.currentRow if self.span == "running" else Window.unboundedFollowing
        return window.rowsBetween(Window.unboundedPreceding, end)


@dataclass(frozen=True)
class Neighbour:
    """The lag or lead of ``columns`` within a group, as a struct; null if there is no such row."""

    columns: Sequence[str]
    side: Literal["previous", "next"] = "previous"

    def of_slice(self) -> Column:
        boundary_agg = F.max_by if self.side == "previous" else F.min_by
        return boundary_agg(F.struct(*self.columns), "_position")

    def from_other_slices(self, summary: Column, window: WindowSpec) -> Column:
        return self._shifted(summary, window)

    def of_row(self, carry: Column, window: WindowSpec) -> Column:
        return F.coalesce(self._shifted(F.struct(*self.columns), window), carry)

    def _shifted(self, value: Column, window: WindowSpec) -> Column:
        return (F.lag(value) if self.side == "previous" else F.lead(value)).over(window)


def row_number() -> Sum:
    """Return a window function for the 1-based row number within each group."""
    return Sum(F.lit(1))


@dataclass(frozen=True)
class SortedGroups:
    """Rows sorted within their groups and partitioned into slices, ready for ``with_columns``."""

    _rows: DataFrame
    _by: Sequence[str]
    _first_rows: DataFrame
    _slices: int

    @classmethod
    def of(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
    ) -> SortedGroups:
        """Range-partition and sort ``df``. If ``by`` is empty, the whole table is one group.

        Spark samples the data to choose range boundaries, so the slices are checkpointed to keep
        them stable across downstream steps and retries.
        """
        sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
        rows = checkpointed(
            sorted_df.withColumn("_position", F.monotonically_increasing_id())
        )
        num_slices = max(rows.rdd.getNumPartitions(), 1)
        rows = rows.withColumn(
            "_slice", F.shiftright("_position", _ROW_BITS).cast("int")
        )
        return cls(
            rows, by, rows.where(F.col("_position") % 2**_ROW_BITS == 0), num_slices
        )

    def where(self, condition: Column) -> SortedGroups:
        """Filter the rows, preserving their order without re-sorting."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **functions: Sum | Neighbour) -> SortedGroups:
        """Add one column for each window function."""
        # Wrapping the join key in a struct makes the join null-safe.
        join_key = F.struct("_slice", *self._by)
        window = Window.partitionBy(*self._by).orderBy("_slice")
        carry_cols = [
            f.from_other_slices(F.col(n), window).alias(n) for n, f in functions.items()
        ]
        carry_df = self._summaries(functions).select(
            join_key.alias("_piece"), F.struct(*carry_cols).alias("_carried")
        )
        # Hash partitioning would assign several slices to some tasks and none to others.
        rows = self._rows.repartitionById(self._slices, "_slice")
        # The broadcast table has at most two rows per slice.
        rows = rows.join(F.broadcast(carry_df), join_key == F.col("_piece"), "left")
        local_window = Window.partitionBy(*self._by, "_slice").orderBy("_position")
        columns = {
            n: f.of_row(F.col("_carried")[n], local_window)
            for n, f in functions.items()
        }
        return replace(self, _rows=rows.withColumns(columns).drop("_piece", "_carried"))

    def rows(self) -> DataFrame:
        """Return the rows with the added columns, dropping the internal ones."""
        return self._rows.drop("_slice", "_position")

    def _summaries(self, functions: Mapping[str, Sum | Neighbour]) -> DataFrame:
        """Compute per-slice aggregates for each group that may span a slice boundary."""
        rows = self._rows
        if self._by:
            # Any such group is the first in some slice, so this table needs only one row per slice.
            keys = self._first_rows.select(F.struct(*self._by).alias("_first"))
            rows = rows.join(
                F.broadcast(keys), F.struct(*self._by) == F.col("_first"), "semi"
            )
        summaries = [
            function.of_slice().alias(name) for name, function in functions.items()
        ]
        return rows.groupBy("_slice", *self._by).agg(*summaries)
