"""Utilities for running this package's Arrow code in Spark tasks with bounded memory."""

from __future__ import annotations

import hashlib
import io
import os
import weakref
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Generic, TypeVar
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quitanda.llm.arrays import get_lengths
from quitanda.session import new_temp_path
from quitanda.sources import files

T = TypeVar("T")

# Spark batches hold thousands of documents, so they are processed in slices of about this size.
SLICE_BYTES = 2**21
_MAX_VOCABULARY_BYTES = 2**26

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: weakref.WeakSet = weakref.WeakSet()
# Keyed by loader name, because each task may get its own copy of the function.
_vocabulary_cache: dict[str, tuple[bytes, object]] = {}


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the application's current and future Python workers."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        # If the package is not a directory, it is a --py-files archive that Spark already ships.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_temp_path(spark, 'library')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds ``limit`` by at most one row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def sliced_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of non-null strings or lists."""
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(get_lengths(batch)):
                yield func(batch[row_slice])

    return F.arrow_udf(process_batches, return_type)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Give the path of {name}, or set TOKENIZER_DIR to its folder")
    return f"{folder}/{name}"


class SharedVocabulary(Generic[T]):
    """A broadcast vocabulary file that is loaded once per worker process."""

    def __init__(
        self, spark: SparkSession, path: str, loader: Callable[[bytes], T]
    ) -> None:
        is_remote = bool(urlparse(path).scheme)
        content = (
            files.read_bytes(spark, path) if is_remote else Path(path).read_bytes()
        )
        if len(content) > _MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{path} is too large for a vocabulary: {len(content)} bytes"
            )
        self._load = loader
        self._digest = hashlib.sha256(content).digest()
        self._content = spark.sparkContext.broadcast(content)

    def get(self) -> T:
        """Return the vocabulary, loading it from the broadcast on a cache miss."""
        cached_digest, vocabulary = _vocabulary_cache.get(
            self._load.__qualname__, (None, None)
        )
        if cached_digest != self._digest:
            vocabulary = self._load(self._content.value)
            _vocabulary_cache[self._load.__qualname__] = self._digest, vocabulary
        return vocabulary
