"""Ingestion stage: load the eight raw CSV exports without cleaning, and profile them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.config import Rules
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import union_by_name
from quitanda.operators.cleaning import parse_order_times
from quitanda.operators.profiling import profile_columns, profile_rows
from quitanda.schemas import EXPORTS, ORDERS, SCHEMAS, TRANSLATION, InputError
from quitanda.session import run_concurrently
from quitanda.sources.csv import read_csv
from quitanda.sources.parquet import store_tables


def load_exports(
    spark: SparkSession, folder: str, file_names: Mapping[str, str] | None = None
) -> dict[str, DataFrame]:
    """Load the eight CSV exports in ``folder`` as typed DataFrames, keyed by table name.

    Each table is read from ``NAME.csv`` unless ``file_names`` maps it to another file, folder or
    glob pattern. Raises a single ``InputError`` listing all missing files and required columns.
    See ``read_csv`` for field parsing rules.
    """
    file_names = file_names or {}
    unknown = sorted(set(file_names) - set(EXPORTS))
    if unknown:
        raise InputError(
            f"Unknown tables {', '.join(unknown)}; expected {', '.join(EXPORTS)}"
        )

    def try_load_table(name: str) -> DataFrame | InputError:
        path = f"{folder}/{file_names.get(name, f'{name}.csv')}"
        try:
            if name == TRANSLATION:
                return _read_translation(spark, path)
            return read_csv(spark, path, SCHEMAS[name])
        except InputError as error:
            return error

    tables = run_concurrently(
        spark, {name: partial(try_load_table, name) for name in EXPORTS}
    )
    errors = [str(table) for table in tables.values() if isinstance(table, InputError)]
    if errors:
        raise InputError("\n".join(errors))
    return tables


def _read_translation(spark: SparkSession, path: str) -> DataFrame:
    """Read the translation file in line order, generating ``line_no`` if it is absent.

    Order matters because the file is maintained manually and later rows override earlier ones.
    """
    schema = replace(SCHEMAS[TRANSLATION], optional=("line_no",))
    translations = read_csv(spark, path, schema, in_order=True)
    if "line_no" in translations.columns:
        return translations
    return translations.select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), "*"
    )


def import_orders(
    spark: SparkSession, path: str, time_formats: Mapping[str, str]
) -> DataFrame:
    """Read an order export as a typed table, parsing timestamps with per-column formats.

    A timestamp is null unless the entire value matches its format, and components absent from the
    format default to zero. Columns without a format use the standard one. No values are imputed.
    """
    orders = read_csv(spark, path, SCHEMAS[ORDERS])
    return parse_order_times(orders, Rules(time_format=time_formats))


def ingest(
    spark: SparkSession,
    input_folder: str,
    tables_folder: str | None = None,
    file_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the exports and return row, null and exact distinct counts for each column.

    If ``tables_folder`` is set, the tables are written there as Parquet for downstream queries.
    """
    tables = load_exports(spark, input_folder, file_names)
    if tables_folder is not None:
        tables = store_tables(spark, tables, tables_folder, "ingestion")
    return profile_columns(tables)


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each table."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )


def table_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, columns, null values and duplicate rows in each raw table."""
    raw_tables = Marketplace.of(spark, source).raw
    return union_by_name(
        profile_rows(raw_tables[name]).select(F.lit(name).alias("table_name"), "*")
        for name in EXPORTS
    )
