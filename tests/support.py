"""Helpers for building small marketplace datasets and comparing query results."""

from __future__ import annotations

import itertools
import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quitanda.operators.joins import HOT_KEY_ROWS
from quitanda.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

# Exercise the large-table code paths on small inputs: disable automatic broadcast joins and
# partition coalescing, and lower the threshold for salting hot keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS: "10",
}


def sample_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as sf0.01."""
    data_dir = os.environ.get("TEST_DATA_DIR")
    if not data_dir:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{data_dir}/{scale_factor}"


def make_arrow_table(name: str, rows: Sequence[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with a raw table's schema from tuples or dicts (missing keys are null)."""
    types = SCHEMAS[name].types
    records = [
        r if isinstance(r, Mapping) else dict(zip(types, r, strict=True)) for r in rows
    ]
    assert all(record.keys() <= types.keys() for record in records)
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in types.items()]
    )
    return pa.Table.from_pylist(records, schema)


def add_file(data_dir: Path, name: str, table: pa.Table) -> None:
    """Append a Parquet part file to a raw table."""
    path = Path(data_dir) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write then rename, so a running streaming query never reads a partial file.
    pq.write_table(table, path / "_draft")
    (path / "_draft").rename(path / f"part-{len(list(path.iterdir())):03d}.parquet")


def write_tables(data_dir: Path, tables: Mapping[str, Sequence], files: int = 1) -> str:
    """Write all raw tables as Parquet. Any table not in ``tables`` is written empty."""
    for name in SCHEMAS:
        for file_index in range(files):
            add_file(
                data_dir,
                name,
                make_arrow_table(name, tables.get(name, [])[file_index::files]),
            )
    return str(data_dir)


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the raw tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: Sequence) -> list:
    return [(v is None, float(f"{v:.9g}") if isinstance(v, float) else v) for v in row]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-11)
    return found == expected


def assert_same_rows(
    found: Sequence, expected: Sequence, ordered: bool = False
) -> None:
    """Assert that rows match, including duplicates, allowing for float error from summation order."""
    assert len(found) == len(expected), f"{len(found)} rows, expected {len(expected)}"
    if not ordered:
        found = sorted(found, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(found, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    df: DataFrame, data_dir: str | Path, sql: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(t, t)) for name, t in zip(expected.columns, types)
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(collect_rows(df), expected.fetchall(), ordered)


@contextmanager
def stopping_once(
    module, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Patch a function to raise on call number ``call``, either before or ``after`` it runs."""
    original = getattr(module, name)
    call_counter = itertools.count(1)

    def inject_failure(*args):
        if next(call_counter) != call:
            return original(*args)
        if after:
            original(*args)
        raise RuntimeError("The job was stopped")

    with mock.patch.object(module, name, inject_failure):
        yield


@contextmanager
def recording(owner, name: str) -> Iterator[list[tuple]]:
    """Spy on a function or method, recording the arguments and return value of each call."""
    original, calls = getattr(owner, name), []

    def record_call(*args):
        result = original(*args)
        calls.append((args, result))
        return result

    with mock.patch.object(owner, name, record_call):
        yield calls
