"""File system operations that Spark's readers and writers do not provide.

These helpers use the Hadoop FileSystem API, so they accept the same paths as Spark. Use them for
listings, headers and manifests, never for table data.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path as Spark does, to a qualified URI that other file system clients accept."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_folder(
    spark: SparkSession, folder: str, with_hidden: bool = False
) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if with_hidden or not _is_hidden(name))


def claim_output_path(spark: SparkSession, path: str, job: str) -> None:
    """Reserve an output path for ``job``, failing if it contains anything the job did not write.

    A raw table is indistinguishable from previous output, so a hidden marker file records which job
    owns the path. The marker is stored next to the path so that it survives an interrupted write.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(parent, f"_{name}.job")
    fs, hadoop_path = _resolve_path(spark, marker_path)
    is_owner = fs.exists(hadoop_path) and read_text(spark, marker_path) == job
    for child in list_folder(spark, path, with_hidden=not is_owner):
        if not (is_owner and re.fullmatch(r"part-.*|\w+=.*", child)):
            raise FileExistsError(
                f"Will not replace {path}: the {job} job did not write {child}"
            )
    if not is_owner:
        write_bytes(spark, marker_path, job.encode(), overwrite=True)


def iter_data_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the non-empty files that Spark would read for a file, directory or glob."""
    fs, hadoop_path = _resolve_path(spark, pattern)

    def walk_files(statuses) -> Iterator[str]:
        for status in statuses:
            if status.isDirectory():
                children = fs.listStatus(status.getPath())
                yield from walk_files(
                    s for s in children if not _is_hidden(s.getPath().getName())
                )
            elif status.getLen() > 0 and not _is_hidden(status.getPath().getName()):
                yield status.getPath().toString()

    return walk_files(fs.globStatus(hadoop_path) or ())


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the first file from ``iter_data_files``, or None if there are none."""
    return next(iter_data_files(spark, pattern), None)


def read_first_bytes(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file, decompressing based on its extension."""
    fs, hadoop_path = _resolve_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    raw_stream = fs.open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(size))


def read_parquet_fields(spark: SparkSession, path: str) -> list[str]:
    """Read the field declarations, such as ``optional int32 name;``, from a Parquet footer."""
    fs, hadoop_path = _resolve_path(spark, path)
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    input_file_class = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    with closing(
        reader_class.open(input_file_class.fromPath(hadoop_path, fs.getConf()))
    ) as reader:
        lines = reader.getFileMetaData().getSchema().toString().splitlines()
    return [line.strip() for line in lines[1:-1]]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = False
) -> None:
    """Write a small file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, overwrite)) as stream:
        stream.write(content)


def _new_staging_path(folder: str) -> str:
    return posixpath.join(folder, f"_draft-{uuid.uuid4().hex}")


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    staging_path = _new_staging_path(posixpath.dirname(path))
    write_bytes(spark, staging_path, text.encode())
    fs, target = _resolve_path(spark, path)
    if fs.exists(target) or not fs.rename(
        _resolve_path(spark, staging_path)[1], target
    ):
        raise FileExistsError(f"Another writer has created {path}")


def publish_file(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file to ``path``, overwriting it, so readers never see a partial write."""
    fs, target = _resolve_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(_resolve_path(spark, draft)[1], target, options)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging directory in ``parent`` and delete it on exit."""
    staging_dir = _new_staging_path(parent)
    fs, hadoop_path = _resolve_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)
