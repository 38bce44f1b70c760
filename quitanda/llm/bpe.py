"""Distributed BPE encoding by tree concatenation, and decoding.

A long text is bisected into short chunks. A split may fall anywhere: inside a word, a run of
spaces or a special token. The chunks are distributed across the cluster and encoded in parallel.
Their ids are then merged pairwise up the tree, and ``ByteBpe.concatenate`` re-encodes each chunk
boundary. A short text is a single-leaf tree and is encoded without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quitanda.llm.arrays import (
    binary_array,
    get_binary_buffers,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from quitanda.llm.byte_bpe import ByteBpe
from quitanda.llm.frames import text_or_empty
from quitanda.llm.tasks import SharedVocabulary, sliced_udf

_RESULT_SCHEMA = "struct<ids: array<int>, decoded: string>"


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    leaf_bytes: int = 2**15,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's id and the token ``ids`` of its text, matching the ``tokenizers`` library.

    ``tokenizer_path`` is a byte-level BPE ``tokenizer.json``. No special tokens, padding or
    truncation are applied. Texts over ``leaf_bytes`` are split, which never changes their ids.
    ``round_trip`` adds ``decoded``, the output of ``decode``, without a second transfer to Python.

    Null or empty texts produce no ids. Rows with a null or duplicate id, and duplicate rows, each
    get their own result. Empty input returns no rows, and other columns are ignored.
    """
    if leaf_bytes < 16:
        raise ValueError(
            "Leaves need 16 bytes or more, so that each can hold a whole character"
        )
    spark = docs.sparkSession
    tokenizer = SharedVocabulary(spark, tokenizer_path, ByteBpe)

    def encode_leaves(leaves: pa.Array) -> pa.Array:
        return tokenizer.get().encode(leaves)

    def concatenate_leaves(trees: pa.Array) -> pa.Array:
        leaves = ([leaf.values.to_numpy() for leaf in tree.values] for tree in trees)
        merged_ids = list(map(tokenizer.get().concatenate, leaves))
        return list_array(
            np.concatenate(merged_ids), lengths_to_offsets(list(map(len, merged_ids)))
        )

    def build_result_column(
        get_ids: Callable[[pa.Array], pa.Array], column: str
    ) -> Column:
        def compute(values: pa.Array) -> pa.Array:
            ids = get_ids(values)
            decoded = (
                tokenizer.get().decode(ids)
                if round_trip
                else pa.nulls(len(ids), pa.string())
            )
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        return sliced_udf(spark, compute, _RESULT_SCHEMA)(column).alias("result")

    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    is_long = F.octet_length("text") > leaf_bytes
    short_encoded = texts.where(~is_long).select(
        "id", build_result_column(encode_leaves, "text")
    )

    leaves = _split_into_leaves(texts.where(is_long), leaf_bytes).hint(
        "rebalance", "id", "digest", "place"
    )
    trees = (
        leaves.withColumn("ids", sliced_udf(spark, encode_leaves, "array<int>")("text"))
        .groupBy("id", "digest")
        .agg(
            F.sort_array(F.collect_set(F.struct("place", "ids"))).alias("leaves"),
            F.count_if(F.col("place") == 0).alias("rows"),
        )
    )
    long_encoded = trees.select(
        "id", build_result_column(concatenate_leaves, "leaves.ids"), "rows"
    )
    long_encoded = long_encoded.withColumn(
        "rows", F.explode(F.sequence(F.lit(1), "rows"))
    ).drop("rows")
    encoded = short_encoded.union(long_encoded).select(
        F.col("id").alias(id_column), "result.*"
    )
    return encoded if round_trip else encoded.drop("decoded")


def decode(
    encoded: DataFrame,
    tokenizer_path: str,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Decode each row's token ids, including special tokens, into ``text_column``.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid
    UTF-8 becomes U+FFFD. Rows are decoded independently; an existing ``text_column`` is replaced.
    """
    spark = encoded.sparkSession
    tokenizer = SharedVocabulary(spark, tokenizer_path, ByteBpe)
    decode_udf = sliced_udf(
        spark, lambda id_lists: tokenizer.get().decode(id_lists), "string"
    )
    return encoded.withColumn(
        text_column, decode_udf(F.coalesce(ids_column, F.array()))
    )


def _split_into_leaves(texts: DataFrame, leaf_bytes: int) -> DataFrame:
    """Explode each text into chunks, with their index (``place``) and the full text's ``digest``."""
    # Spark's built-in substring would copy the full text once per chunk.
    bisect_udf = sliced_udf(
        texts.sparkSession,
        lambda batch: _bisect_texts(batch, leaf_bytes),
        "array<string>",
    )
    hashed_texts = texts.withColumn("digest", F.sha2("text", 256))
    return hashed_texts.select(
        "id", "digest", F.posexplode(bisect_udf("text")).alias("place", "text")
    )


def _bisect_texts(texts: pa.Array, leaf_bytes: int) -> pa.Array:
    """Split texts longer than ``leaf_bytes`` into 2^k near-equal chunks at character boundaries."""
    data, offsets = get_binary_buffers(texts)
    sizes = np.diff(offsets)
    n_leaves = 2 ** np.ceil(np.log2(sizes / leaf_bytes)).astype(np.int64)
    text_idx = np.repeat(np.arange(len(texts)), n_leaves)
    leaf_idx = concat_ranges(np.zeros_like(n_leaves), n_leaves)
    starts = offsets[text_idx] + sizes[text_idx] * leaf_idx // n_leaves[text_idx]
    while (is_continuation_byte := data[starts] & 0xC0 == 0x80).any():
        starts += is_continuation_byte
    leaves = binary_array(data, np.append(starts, len(data))).cast(pa.string())
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(n_leaves), pa.int32()), leaves
    )
