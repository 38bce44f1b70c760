"""A versioned Parquet table with atomic commits, for jobs that may be interrupted at any point.

Each commit writes new files and then publishes a manifest listing the current data directories.
Until then, readers and reruns see a consistent snapshot of the previous version. Files are never
overwritten or deleted. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from quitanda.sources import files

_PART = "part"
# Streams publish one manifest per micro-batch. Grouping them keeps the latest cheap to find.
_MANIFESTS_PER_FOLDER = 1000


class VersionedTable:
    """The latest version of the table at ``path``, made up of named partitions such as months."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._manifest = self._newest_manifest()

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table does not exist yet."""
        return self._manifest["version"]

    @property
    def parts(self) -> dict[str, str]:
        """Each partition's directory, which changes if and only if the partition is rewritten."""
        return dict(self._manifest["parts"])

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed and must be skipped on replay."""
        last_batch_id = self._manifest["batch_id"]
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        if not self.version:
            raise FileNotFoundError(f"There is no table at {self._path}")
        paths = [
            f"{self._path}/{data_dir}"
            for part, data_dir in self.parts.items()
            if parts is None or part in parts
        ]
        schema = StructType.fromJson(self._manifest["schema"])
        return self._spark.read.schema(schema).parquet(*paths)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.version:
            self._publish(schema, {})

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        data_dir = self._write(df)
        self._publish(df.schema, {data_dir: data_dir}, batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` as a new partition."""
        data_dir = self._write(df)
        self._publish(df.schema, {**self.parts, data_dir: data_dir}, batch_id)

    def replace_parts(
        self, df: DataFrame, partition_key: Column, dropped: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and remove any others listed in ``dropped``.

        ``partition_key`` must be a non-null string. Large partitions are written by multiple tasks.
        """
        data_dir = self._write(
            df.withColumn(_PART, partition_key).hint("rebalance", _PART), _PART
        )
        parts = {
            part: part_dir
            for part, part_dir in self.parts.items()
            if part not in dropped
        }
        for name in files.list_folder(self._spark, f"{self._path}/{data_dir}"):
            parts[unquote(name.removeprefix(f"{_PART}="))] = f"{data_dir}/{name}"
        self._publish(df.schema, parts)

    def unused_folders(self) -> list[str]:
        """List directories used only by older versions or failed writes, for a retention job.

        Call only when no writer is active, since an in-progress write looks like a failed one.
        """
        referenced_dirs = {part_dir.split("/")[1] for part_dir in self.parts.values()}
        all_dirs = files.list_folder(self._spark, f"{self._path}/data")
        return [
            f"{self._path}/data/{name}"
            for name in all_dirs
            if name not in referenced_dirs
        ]

    def _newest_manifest(self) -> dict:
        for group in reversed(files.list_folder(self._spark, f"{self._path}/versions")):
            group_dir = f"{self._path}/versions/{group}"
            if names := files.list_folder(self._spark, group_dir):
                return json.loads(
                    files.read_text(self._spark, f"{group_dir}/{names[-1]}")
                )
        return {"version": 0, "schema": None, "parts": {}, "batch_id": None}

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        data_dir = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._path}/{data_dir}", partitionBy=partition_by)
        return data_dir

    def _publish(
        self, schema: StructType, parts: dict[str, str], batch_id: int | None = None
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "schema": schema.jsonValue(),
            "parts": parts,
            "batch_id": self._manifest["batch_id"] if batch_id is None else batch_id,
        }
        group = manifest["version"] // _MANIFESTS_PER_FOLDER
        path = f"{self._path}/versions/{group:09d}/{manifest['version']:012d}.json"
        files.publish_text(self._spark, path, json.dumps(manifest))
        self._manifest = manifest
