"""Convert raw documents to a mixed stream of token ids using five ``quitanda.llm`` stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All but the last return the ``documents`` columns and drop
any others. Every stage reads texts without truncation, propagates a null ``lang`` or ``n_chars``,
and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.llm import queries
from quitanda.llm.secret_scan import SecretScanner, find_common_identifiers
from quitanda.llm.text_dedup import drop_near_duplicates
from quitanda.sources.parquet import WorkTables, materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    All documents are kept if either label class is missing. Null text is scored as empty text.
    Identical texts get the same prediction regardless of id, and ties at the threshold are kept.
    """
    classified = queries.fit_quality(spark, sf_dir).classify(docs.select(COLUMNS))
    return classified.where(F.col("predicted") == 1).select(COLUMNS)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group.

    Null and empty texts form one group. Rows sharing an id are deduplicated to one row; rows with
    a null id are all kept.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Documents without secrets are unchanged.

    All rows are preserved, including duplicates, and null text stays null.
    """
    redacted = SecretScanner(find_common_identifiers(docs)).redact(docs.select(COLUMNS))
    n_chars = F.when(F.col("redacted"), F.length("text")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled rows keep their id.

    Null is treated as a separate source. Duplicate rows are each counted and sampled equally often.
    A null or empty text is emitted once per full epoch of its source.
    """
    return queries.MIX.mix(docs.select(COLUMNS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``ids``, ``n_tokens`` and the digest of its decoded text.

    Null or empty text produces no token ids. Duplicate rows each produce an output row.
    """
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_first_copies),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir``, so executor loss
    never triggers recomputation of an earlier stage. Only the final output is retained.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with WorkTables() as work_tables:
        for index, (name, stage) in enumerate(intermediate_stages):
            previous_docs, docs = docs, work_tables.add(
                stage(spark, docs, sf_dir), name
            )
            if index:
                work_tables.release(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
