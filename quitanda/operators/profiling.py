"""Profiling and data quality metrics for arbitrary tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quitanda.functions import named
from quitanda.functions.numbers import sum_or_zero
from quitanda.operators.aggregates import union_by_name


def count_nulls_in_row(df: DataFrame) -> Column:
    """Return an expression that counts the null values in each row."""
    null_flags = [named(name).isNull().cast("long") for name in df.columns]
    return sum(null_flags[1:], null_flags[0])


def count_nulls_by_column(df: DataFrame) -> DataFrame:
    """Return each ``column_name`` with the table's ``row_count`` and its own ``null_count``."""
    non_null_counts = F.array(*(F.count(named(name)) for name in df.columns))
    counts = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
    columns = F.explode(F.map_from_arrays(F.lit(df.columns), "filled"))
    return counts.select("row_count", columns.alias("column_name", "values")).select(
        "column_name",
        "row_count",
        (F.col("row_count") - F.col("values")).alias("null_count"),
    )


def profile_rows(df: DataFrame) -> DataFrame:
    """Return one row counting rows, columns, null cells, rows with nulls and duplicate rows."""
    distinct_rows = df.groupBy(*map(named, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    frequency = F.col("_copies")
    null_count = count_nulls_in_row(df)
    return distinct_rows.agg(
        sum_or_zero(frequency).alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        sum_or_zero(null_count * frequency).alias("null_cells"),
        sum_or_zero(F.when(null_count > 0, frequency)).alias("rows_with_null"),
        sum_or_zero(frequency - 1).alias("repeated_rows"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, column, null and exact distinct counts for each column of each table.

    Tables are unpivoted to (column, value) rows and aggregated together, so each is scanned once.
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    col_ids = {column: col_id for col_id, column in enumerate(columns)}
    unpivoted_dfs = []
    for table, df in tables.items():
        # Adding 0 normalizes -0.0 to 0.0 before the cast to string.
        values = [
            named(c) + 0 if dtype == "double" else named(c) for c, dtype in df.dtypes
        ]
        strings = F.array(*(value.cast("string") for value in values))
        col_id = F.col("pos") + col_ids[table, df.columns[0]]
        unpivoted_dfs.append(
            df.select(F.posexplode(strings)).select(col_id.alias("number"), "col")
        )
    value_counts = union_by_name(unpivoted_dfs).groupBy("number", "col").count()

    # Placeholder rows with a null count keep the columns of empty tables in the result.
    placeholders = value_counts.sparkSession.range(len(columns), numPartitions=1)
    placeholders = placeholders.select(F.col("id").cast("int").alias("number"))
    profile = (
        union_by_name([value_counts, placeholders])
        .groupBy("number")
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(F.when(F.col("col").isNull(), F.col("count"))).alias(
                "null_count"
            ),
            F.count("col").alias("distinct_count"),
        )
    )
    return profile.select(
        F.get(F.lit([table for table, _ in columns]), "number").alias("table_name"),
        F.get(F.lit([name for _, name in columns]), "number").alias("column_name"),
        "row_count",
        F.get(F.lit([len(tables[t].columns) for t, _ in columns]), "number").alias(
            "column_count"
        ),
        "null_count",
        "distinct_count",
    )


def audit_foreign_keys(
    parent: DataFrame, children: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Count rows, null keys, orphan rows and unreferenced parent keys for each child table.

    Keys from all tables are counted in one aggregation, which avoids join skew from hot keys.
    """
    tables = [parent, *children.values()]
    keys = union_by_name(
        df.select(key, F.lit(i).alias("table")) for i, df in enumerate(tables)
    )
    key_counts = keys.groupBy(key).agg(
        *(
            F.count_if(F.col("table") == i).alias(f"rows_{i}")
            for i in range(len(tables))
        )
    )
    is_null = F.col(key).isNull()
    in_parent = F.col("rows_0") > 0

    def audit_child(child: str, row_count: Column) -> Column:
        return F.struct(
            F.lit(child).alias("child_table"),
            F.lit(key).alias("column_name"),
            sum_or_zero(row_count).alias("child_rows"),
            sum_or_zero(F.when(is_null, row_count)).alias("null_rows"),
            sum_or_zero(F.when(~is_null & ~in_parent, row_count)).alias("orphan_rows"),
            F.count_if(~is_null & in_parent & (row_count == 0)).alias("unused_keys"),
        )

    audits = [
        audit_child(child, F.col(f"rows_{i}"))
        for i, child in enumerate(children, start=1)
    ]
    return key_counts.agg(F.array(*audits).alias("audits")).select(F.inline("audits"))
