"""Test that invalid UTF-8 gives the same results as text decoded with replacement characters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quitanda.llm import queries
from tests.llm.support import table
from tests.support import assert_same_rows, collect_rows

# Deliberately malformed UTF-8. The email address and password are fake test values.
INVALID_UTF8_TEXTS = [
    b"caf\xe9 ana@example.com",
    b"caf\xff ana@example.com",
    b"\x80\x80 password=0a1b2c3d4e5f6a7b8c cut off \xf0\x9f\x98",
    b"long \xbf\xbf\xbf\xbf\xbf\xbf\xbf" * 3000,
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> list[str]:
    """Return paths to a malformed corpus and a copy decoded with Python's ``errors="replace"``."""

    def write_corpus(texts: list[bytes]) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        docs = table(spark, enumerate(texts), "doc_id long, text binary")
        docs = docs.withColumn("text", F.col("text").cast("string"))
        docs.write.parquet(f"{folder}/documents.parquet")
        labels = docs.select(
            "doc_id", (F.col("doc_id") < 3).cast("int").alias("quality")
        )
        labels.write.parquet(f"{folder}/labels.parquet")
        return str(folder)

    return [
        write_corpus(INVALID_UTF8_TEXTS),
        write_corpus(
            [text.decode(errors="replace").encode() for text in INVALID_UTF8_TEXTS]
        ),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data_audit,
        queries.secret_audit,
        queries.bpe_audit,
        queries.document_token_counts,
        queries.token_store_audit,
        queries.document_quality,
        queries.duplicate_documents,
    ],
)
def test_malformed_bytes_are_read_as_replacement_characters(spark, folders, query):
    malformed_rows, repaired_rows = (
        collect_rows(query(spark, folder)) for folder in folders
    )
    assert len(malformed_rows) == len(INVALID_UTF8_TEXTS)
    assert_same_rows(malformed_rows, repaired_rows)
