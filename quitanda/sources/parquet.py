"""Parquet storage for raw tables, with one ``NAME.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from quitanda.schemas import SCHEMAS, InputError
from quitanda.session import run_concurrently, get_shared_folder, new_temp_path
from quitanda.sources import files

_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

# Nullable Parquet field declaration for each Spark type used in the raw tables.
_PARQUET_FIELDS = {
    "string": "optional binary {} (STRING);",
    "int": "optional int32 {};",
    "bigint": "optional int64 {};",
    "double": "optional double {};",
    "timestamp_ntz": "optional int64 {} (TIMESTAMP(MICROS,false));",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table under ``folder``."""
    return f"{folder}/{name}.parquet"


class ParquetTables(Mapping[str, DataFrame]):
    """The raw tables in a directory. Each is loaded and its columns validated on first access."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}
        self._opening = {name: Lock() for name in SCHEMAS}

    def __getitem__(self, name: str) -> DataFrame:
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = self._open(name)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS and files.exists(
            self._spark, table_path(self._folder, name)
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in SCHEMAS if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, processing any backlog in size-limited micro-batches."""
        if name not in self:
            raise InputError(f"There is no table at {table_path(self._folder, name)}")
        if files.find_first_data_file(self._spark, table_path(self._folder, name)):
            # Validate the schema first: a stream would silently read missing columns as null.
            self._open(name)
        batch_bytes = (
            _BATCH_BYTES_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        # The default maxFileAge would skip late-arriving files written over a week ago.
        reader = self._spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )
        # Use a glob pattern so that the path can be either a single file or a directory.
        return reader.schema(SCHEMAS[name].ddl).parquet(
            table_path(self._folder, f"{{{name}}}")
        )

    def _open(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        path = table_path(self._folder, name)
        sample_file = files.find_first_data_file(self._spark, path)
        if sample_file is None:
            raise InputError(f"There is no table at {path}")
        expected_fields = [
            _PARQUET_FIELDS[dtype].format(column)
            for column, dtype in schema.types.items()
        ]
        if files.read_parquet_fields(self._spark, sample_file) == expected_fields:
            return self._spark.read.schema(schema.ddl).parquet(path)
        # Schema inference costs a Spark job, so use it only when the columns or types differ.
        df = self._spark.read.parquet(path)
        schema.require(df.columns, path)
        return df


def store(
    df: DataFrame, path: str, job: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting only ``job``'s own output, and read it back."""
    files.claim_output_path(df.sparkSession, path, job)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared checkpoint directory for repeated reads.

    Like a checkpoint, this truncates the lineage and survives executor loss. It also enables column
    pruning and gives downstream joins accurate size statistics.
    """
    return _write_and_reload(df, new_temp_path(df.sparkSession, prefix))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTables(ExitStack):
    """Materialized intermediate tables that are cleaned up on release or on context exit."""

    def __init__(self) -> None:
        super().__init__()
        self._folders: dict[DataFrame, ExitStack] = {}

    def add(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` in a new temporary directory and read it back."""
        spark = df.sparkSession
        cleanup_stack = self.enter_context(ExitStack())
        temp_dir = cleanup_stack.enter_context(
            files.draft_folder(spark, get_shared_folder(spark))
        )
        materialized_df = _write_and_reload(df, f"{temp_dir}/{name}")
        self._folders[materialized_df] = cleanup_stack
        return materialized_df

    def cached(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` on the executors until context exit. Lost partitions are recomputed."""
        self.callback(df.unpersist)
        return df.persist()

    def release(self, df: DataFrame) -> None:
        """Delete a table returned by ``add``. It must not be read afterwards."""
        self._folders.pop(df).close()


def store_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, job: str
) -> dict[str, DataFrame]:
    """Write several tables to ``folder`` concurrently and read them back."""
    writes = {
        name: partial(store, df, table_path(folder, name), job)
        for name, df in tables.items()
    }
    return run_concurrently(spark, writes)
