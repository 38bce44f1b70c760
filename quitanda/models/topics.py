"""Unsupervised topic modelling for complaints.

Messages are grouped by spectral clustering on their terms (Dhillon, "Co-clustering documents and
words using bipartite spectral graph partitioning", 2001). Complaints are short, so two on the same
topic often have no terms in common. Their terms do co-occur in other messages, which the leading
components of the scaled document-term matrix capture.
"""

from __future__ import annotations

import unicodedata

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.functions.business import is_complaint
from quitanda.functions.text import strip_accents, words
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import union_by_name, value_counts
from quitanda.operators.spectral import with_principal_components
from quitanda.sources.parquet import materialize

# Number of feature hashing buckets, which fixes the model size.
_NUM_FEATURES = 2**16
_WORDS_PER_LABEL = 8
# Additive smoothing for term frequencies, as a fraction of the mean frequency.
_RARE_WORD_DAMPING = 0.3


def _stop_words() -> list[str]:
    """Return Spark's Portuguese stop words, with accents stripped to match the tokens."""
    stop_words = StopWordsRemover.loadDefaultStopWords("portuguese")
    decomposed = (unicodedata.normalize("NFD", word) for word in stop_words)
    return [word.encode("ascii", "ignore").decode() for word in decomposed]


def _tokenize_complaints(market: Marketplace) -> DataFrame:
    tokens = words(strip_accents("review_comment_message"), min_length=3)
    complaints = market.reviews.where(is_complaint(market.rules)).select(
        "review_id",
        "order_id",
        "review_comment_message",
        F.array_except(tokens, F.lit(_stop_words())).alias("terms"),
    )
    return materialize(complaints, "complaint-terms")


def _assign_topics(complaints: DataFrame, topics: int) -> DataFrame:
    """Add a ``topic`` column. Every complaint must have at least one term."""
    feature_indices = F.transform(
        "terms", lambda term: F.pmod(F.xxhash64(term), F.lit(_NUM_FEATURES))
    )
    documents = complaints.withColumn("columns", feature_indices)
    counts = value_counts(documents, F.explode("columns"), "column", "count").toArrow()
    active_indices, frequencies = (column.to_numpy() for column in counts.columns)
    # Down-weight common terms and long messages. Smoothing with the means prevents rare terms and
    # very short messages from forming their own topics.
    scales = np.zeros(_NUM_FEATURES)
    scales[active_indices] = (
        frequencies + _RARE_WORD_DAMPING * frequencies.mean()
    ) ** -0.5
    mean_length = int(frequencies.sum()) / complaints.count()
    documents = documents.withColumn("weight", (F.size("terms") + mean_length) ** -0.5)

    projected = with_principal_components(documents, scales, topics - 1)
    projected = projected.select(
        *complaints.columns, array_to_vector("components").alias("centred")
    )
    embeddings = Normalizer(inputCol="centred", outputCol="features").transform(
        projected
    )
    embeddings = materialize(embeddings.drop("centred"), "complaint-points")
    model = KMeans(k=topics, seed=0, maxIter=50, tol=0.01, predictionCol="topic").fit(
        embeddings
    )
    return model.transform(embeddings).drop("features")


def _label_topics(clustered: DataFrame) -> DataFrame:
    """Label each ``topic`` with ``topic_words`` that are both frequent in it and specific to it."""
    terms = clustered.select("topic", F.explode("terms").alias("word"))
    exclusivity = F.col("count") / F.sum("count").over(Window.partitionBy("word"))
    term_scores = (
        terms.groupBy("topic", "word")
        .count()
        .withColumn("merit", F.col("count") * exclusivity)
    )
    # Spark applies the rank limit in each task before the window shuffle.
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(F.desc("merit"), "word")
    )
    top_terms = term_scores.withColumn("place", rank).where(
        F.col("place") <= _WORDS_PER_LABEL
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_terms.groupBy("topic").agg(
        F.array_join(sorted_terms, " ").alias("topic_words")
    )


def complaint_topics(spark: SparkSession, source: Source, topics: int = 6) -> DataFrame:
    """Return each complaint with its main ``topic`` and that topic's top terms, ``topic_words``.

    Both are null only if no terms remain after removing stop words and very short words.
    """
    if topics < 2:
        raise ValueError("It takes at least two topics to tell complaints apart")
    complaints = _tokenize_complaints(Marketplace.of(spark, source))
    has_terms = F.size("terms") > 0
    if complaints.where(has_terms).isEmpty():
        null_columns = {
            "topic": F.lit(None).cast("int"),
            "topic_words": F.lit(None).cast("string"),
        }
        return complaints.drop("terms").withColumns(null_columns)

    clustered = _assign_topics(complaints.where(has_terms), topics)
    # The label table has one row per topic, so it is safe to broadcast.
    labelled = clustered.join(F.broadcast(_label_topics(clustered)), "topic")
    return union_by_name([complaints.where(~has_terms), labelled]).drop("terms")
