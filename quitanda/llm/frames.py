"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quitanda.operators.joins import HotKeys, JoinType

# Session config key and default for the maximum row count of a broadcast id table.
MAX_BROADCAST_IDS = "spark.quitanda.broadcastIds"
_DEFAULT_MAX_BROADCAST_IDS = 1_000_000


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and malformed UTF-8 with U+FFFD.

    Spark passes malformed bytes through, but a single one would fail every attempt of a Python task.
    """
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_column = temp_column_name()
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def _is_broadcastable(ids: DataFrame) -> bool:
    return ids.count() <= int(
        ids.sparkSession.conf.get(MAX_BROADCAST_IDS, str(_DEFAULT_MAX_BROADCAST_IDS))
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized or cached fixed-width table if it is within the row limit.

    This avoids shuffling the texts it is joined with. Larger tables are returned unchanged.
    """
    return F.broadcast(ids) if _is_broadcastable(ids) else ids


def lookup_ids(
    facts: DataFrame, ids: DataFrame, key: str, how: JoinType = "inner"
) -> DataFrame:
    """Join ``facts`` to a lookup table on a possibly skewed key.

    ``ids`` must be materialized or cached, with fixed-width columns and one row per key.
    """
    if _is_broadcastable(ids):
        return facts.join(F.broadcast(ids), key, how)
    return HotKeys.find(facts, key).join(facts, ids, how)
