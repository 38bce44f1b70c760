"""Random-access storage for a tokenized corpus, sorted by ascending document id.

A store directory contains ``token_shards`` files under ``shards``, plus two Parquet tables:
``documents`` maps each document to its shard and frame, and ``manifest`` records each shard's start
offset in the token stream. Tasks write shards directly, using file names unique to each attempt.
Only attempts committed by Spark appear in the tables, and readers never list the directory, so a
failed or retried task can only leave orphaned files. The manifest is written last and marks the
store as complete.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quitanda.llm.arrays import binary_array, get_lengths, lengths_to_offsets
from quitanda.llm.byte_bpe import WORD_DELIMITERS, is_plain_byte_bpe
from quitanda.llm.frames import text_or_empty
from quitanda.llm.tasks import SharedVocabulary, ship_library, slice_by_size
from quitanda.llm.token_shards import ShardReader, ShardWriter
from quitanda.llm.words import WordCache
from quitanda.session import get_shuffle_partitions
from quitanda.sources import files

# Limits the size of the seek table that a writer or reader keeps in memory.
_MAX_FRAMES = 2**18
_WRITE_BUFFER_BYTES = 2**20

_DOCUMENTS_SCHEMA = "doc_id long, shard string, frame int, n_tokens long"
_MANIFEST_SCHEMA = "shard string, n_documents long, n_tokens long, start long"


@dataclass(frozen=True)
class TokenStore:
    """A token store in ``folder``, which executors must be able to access via Spark and Arrow."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        id_column: str = "doc_id",
        text_column: str = "text",
        shard_tokens: int = 2**27,
    ) -> TokenStore:
        """Tokenize full documents with ``tokenizers`` and write each with ``end_id`` appended.

        The directory must be new or empty. Shards roll over at ``shard_tokens`` tokens, but a
        document is never split across shards. Null or empty text is stored as just ``end_id``.
        Null ids sort last, and rows with duplicate ids are all kept, ordered by text hash. Empty
        input produces an empty store. Other columns are ignored.
        """
        spark = docs.sparkSession
        if not 0 <= end_id < 2**31:
            raise ValueError(f"{end_id} is no token id")
        if files.list_folder(spark, folder):
            raise FileExistsError(
                f"Will not write a token store over what is in {folder}"
            )
        ship_library(spark)
        store = cls(spark, folder)
        tokenizer = SharedVocabulary(spark, tokenizer_path, _TokenizersEncoder)
        writer = _PartitionWriter(store._shards_uri(), tokenizer, end_id, shard_tokens)

        texts = docs.select(
            F.col(id_column).cast("long").alias("id"),
            text_or_empty(text_column).alias("text"),
            F.xxhash64(text_or_empty(text_column)).alias("hash"),
        )
        sort_keys = [F.asc_nulls_last("id"), "hash"]
        sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df.mapInArrow(writer.write, _DOCUMENTS_SCHEMA).write.parquet(
            f"{folder}/documents"
        )

        shards = store.documents().groupBy("shard")
        shards = shards.agg(
            F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
        )
        # The unpartitioned window is safe because there is only one row per shard file.
        start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
        shards.withColumn("start", start).write.parquet(f"{folder}/manifest")
        return store

    def documents(self) -> DataFrame:
        """Return the document index: ``doc_id``, ``shard``, ``frame`` and ``n_tokens``."""
        return self.spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
            f"{self.folder}/documents"
        )

    def manifest(self) -> DataFrame:
        """Return one row per ``shard`` with ``n_documents``, ``n_tokens`` and ``start``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read documents from the shards, optionally only those whose ``doc_id`` is in ``doc_ids``.

        Returns ``doc_id``, ``start`` (the offset in the token stream), ``n_tokens``, and ``ids`` as
        little-endian unsigned 32-bit integers. Only the requested frames are read, decompressed
        and validated. Unknown, null and duplicate ids in ``doc_ids`` are ignored.
        """
        if doc_ids is None:
            shards = self.manifest().withColumn(
                "frames", F.lit(None).cast("array<int>")
            )
        else:
            locations = self.documents().join(
                doc_ids.select("doc_id"), "doc_id", "semi"
            )
            frames = F.sort_array(F.collect_list("frame")).alias("frames")
            shards = self.manifest().join(
                locations.groupBy("shard").agg(frames), "shard"
            )
        ship_library(self.spark)
        uri = self._shards_uri()

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for request in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield from _read_shard(uri, **request)

        requests = shards.select("shard", "start", "frames")
        requests = requests.repartition(get_shuffle_partitions(self.spark))
        return requests.mapInArrow(
            read_shards, "doc_id long, start long, n_tokens long, ids binary"
        )

    def _shards_uri(self) -> str:
        return files.get_qualified_uri(self.spark, f"{self.folder}/shards")


class _TokenizersEncoder:
    """Wraps ``tokenizers``, caching results per word when that cannot change the token ids."""

    def __init__(self, tokenizer_json: bytes) -> None:
        # Each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._encodes_by_word = is_plain_byte_bpe(json.loads(tokenizer_json))
        self._cache = WordCache(self._ids, **WORD_DELIMITERS, slot_bits=21)
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._encodes_by_word:
            return [np.array(ids, np.int32) for ids in self._ids(texts.to_pylist())]
        ids, offsets = self._cache.apply(texts)
        return np.split(ids, offsets[1:-1])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


@dataclass(frozen=True)
class _PartitionWriter:
    """Writes a sorted partition to shards whose file names sort in document order."""

    uri: str
    tokenizer: SharedVocabulary[_TokenizersEncoder]
    end_id: int
    shard_tokens: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = self._encoded(batches)
        for shard_index, first_doc in enumerate(documents):
            name = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}-{uuid.uuid4().hex}.zst"
            yield self._write_shard(name, chain([first_doc], documents))

    def _encoded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for chunk in slice_by_size(get_lengths(batch["text"])):
                encoded = self.tokenizer.get().encode(batch["text"][chunk])
                yield from zip(batch["id"][chunk].to_pylist(), encoded)

    def _write_shard(
        self, name: str, documents: Iterator[tuple[int, np.ndarray]]
    ) -> pa.RecordBatch:
        fs, folder = FileSystem.from_uri(self.uri)
        fs.create_dir(folder)
        id_bytes = 2 if max(self.tokenizer.get().largest_id, self.end_id) < 2**16 else 4
        rows, token_count = [], 0
        with fs.open_output_stream(
            f"{folder}/{name}", None, _WRITE_BUFFER_BYTES
        ) as stream:
            writer = ShardWriter(stream, id_bytes)
            for doc_id, ids in documents:
                ids = np.append(ids, self.end_id)
                rows.append((doc_id, name, writer.add(doc_id, ids), len(ids)))
                token_count += len(ids)
                if token_count >= self.shard_tokens or len(rows) == _MAX_FRAMES:
                    break
            writer.finish()
        types = {"doc_id": pa.int64(), "shard": pa.string(), "frame": pa.int32()}
        return pa.record_batch(
            list(zip(*rows)), pa.schema(types | {"n_tokens": pa.int64()})
        )


def _read_shard(
    uri: str, shard: str, start: int, frames: list[int] | None
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{folder}/{shard}") as stream:
        reader = ShardReader(stream)
        indices = np.arange(len(reader.doc_ids)) if frames is None else np.array(frames)
        lengths = np.diff(reader.starts)[indices]
        for chunk in slice_by_size(4 * lengths):
            ids = np.concatenate(list(reader.documents(indices[chunk])), dtype="<u4")
            packed = binary_array(
                ids.view(np.uint8), 4 * lengths_to_offsets(lengths[chunk])
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        [reader.doc_ids[i] for i in indices[chunk]], pa.int64()
                    ),
                    "start": start + reader.starts[indices[chunk]],
                    "n_tokens": lengths[chunk],
                    "ids": packed.cast(pa.binary()),
                }
            )
