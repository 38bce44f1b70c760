"""Queries that run each operator on a full stored table with production settings.

A corpus folder contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality) and ``embeddings.parquet`` (vec_id, embedding, label). For
operators with large outputs, the query returns counts and hashes that can be compared across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm import bpe, personal_data, secret_scan, spans
from quitanda.llm.embedding_dedup import find_embedding_duplicates
from quitanda.llm.impact_search import ImpactIndex, quantise
from quitanda.llm.mixing import Mixer
from quitanda.llm.quality import QualityRanker
from quitanda.llm.tasks import tokenizer_file
from quitanda.llm.text_dedup import find_near_duplicate_clusters
from quitanda.llm.token_counts import count_tokens
from quitanda.llm.token_store import TokenStore
from quitanda.session import new_temp_path
from quitanda.sources.parquet import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
MIX = Mixer(weights=(1, 2, 3), total_share=1.0, max_epochs=3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(table_path(folder, name))


def is_held_out() -> Column:
    """Return a predicate for the third of the documents held out to test the quality ranker."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality(spark: SparkSession, folder: str) -> QualityRanker:
    """Train a quality ranker on the folder's documents, excluding held-out labels."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return QualityRanker.from_labels(docs, labels.where(~is_held_out()))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's cluster and its same-label matches with cosine similarity >= 0.98."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), 0.98, within="label"
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept."""
    return find_near_duplicate_clusters(read_table(spark, folder, "documents")).drop(
        "n_rows"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, prediction and held-out flag."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    classified = fit_quality(spark, folder).classify(docs, keep_text=False)
    return classified.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unigram token count of each document."""
    docs = read_table(spark, folder, "documents")
    return count_tokens(docs, tokenizer_file(SENTENCEPIECE_FILE)).select(
        "doc_id", "n_tokens"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th vector by quantised inner product."""
    vectors = read_table(spark, folder, "embeddings")
    vectors = vectors.select("vec_id", quantise("embedding", 256).alias("embedding"))
    return ImpactIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def personal_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a hash of undisguised PII matches, plus all spans, per document."""
    scanned = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    audit_columns = spans.summarize_spans(
        "spans", personal_data.KINDS, lambda span: ~span["disguised"]
    )
    return scanned.select("doc_id", *audit_columns)


def secret_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a hash of pattern matches, plus all secret spans, per document."""
    docs = read_table(spark, folder, "documents")
    scanned = secret_scan.SecretScanner(secret_scan.find_common_identifiers(docs)).find(
        docs
    )
    audit_columns = spans.summarize_spans(
        "spans", secret_scan.PATTERN_KINDS, lambda span: span["kind"] != "novel"
    )
    return scanned.select("doc_id", *audit_columns)


def token_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token store and read back offsets, lengths and checksums."""
    docs = read_table(spark, folder, "documents")
    store = TokenStore.write(
        docs,
        new_temp_path(spark, "tokens"),
        tokenizer_file(BYTE_BPE_FILE),
        EOS_TOKEN_ID,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Return each document's token ``ids``, token count and the hash of its decoded text."""
    return bpe.encode(docs, tokenizer_file(BYTE_BPE_FILE), round_trip=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def bpe_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    joined_ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encode_and_decode(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        "decoded_sha256",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return MIX.plan(read_table(spark, folder, "documents"))
