"""Synthetic text and edge-case data for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quitanda.llm.components import EDGES_PER_TASK
from quitanda.llm.frames import MAX_BROADCAST_IDS
from tests.support import LARGE_DATA_CONF

# Extend LARGE_DATA_CONF to disable ID broadcasts and force iterative connected components.
LARGE_CORPUS_CONF = {**LARGE_DATA_CONF, MAX_BROADCAST_IDS: "-1", EDGES_PER_TASK: "-1"}

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    id ids size score spans group bucket node root kept class_id n_rows n_tokens copies unit
    strength place digest vector shard rank target redacted a.b
""".split()

# Text fragments that commonly break tokenizers, regexes and offset calculations.
EDGE_CASE_FRAGMENTS = (
    *"aabcé1ß×  \n\t.,!?'\"",
    *("'s", "'ll", " the", "ing", "ção", "\r\n", "   ", "aaaaaaa", "0000", "====", "▁"),
    *(" ", "\u0085", " ", "　", "\x00", "\x1c", "́", "日本語", "😡", "\U00013000"),
    *("<|endoftext|>", "<|endof", "<s>", "\u088f", "\U00011de0"),
)


def make_edge_case_texts(
    count: int, fragments: Sequence[str] = EDGE_CASE_FRAGMENTS
) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.choice((0, 1, 3, 20, 200))))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words interleaved with stop words."""

    def generate_word(position: int) -> str:
        synthetic = "".join(
            rng.choices(("ra", "to", "min", "es", "ul", "ba", "qui", "sor"), k=4)
        )
        word = (
            synthetic if position % 3 else rng.choice(("the", "of", "a", "in", "and"))
        )
        return (word.title() if position % 11 == 0 else word) + "." * (
            position % 11 == 10
        )

    return " ".join(map(generate_word, range(num_words)))


def table(
    spark, rows: Iterable[Sequence], ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows`` with at most three partitions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_edge_case_documents(long_text: str) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and long documents, a duplicate row, a duplicate ID and null IDs."""
    texts = [None, "", " \n", long_text, "word"]
    return [
        *enumerate(texts),
        (3, long_text),
        (4, "other"),
        (None, long_text),
        (None, None),
    ]


def reference_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
