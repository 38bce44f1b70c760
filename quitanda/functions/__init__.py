"""Column expressions built from native Spark functions, which run entirely in the JVM."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return F.coalesce(condition, F.lit(False))
