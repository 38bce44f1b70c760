"""Detect customer dissatisfaction from review text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.functions.business import has_message
from quitanda.functions.text import strip_accents, words
from quitanda.functions.times import day_of, parse_time
from quitanda.marketplace import Marketplace, Source
from quitanda.models import DEFAULT_SPLIT
from quitanda.sources.parquet import materialize

# Number of feature hashing buckets, which fixes the model size.
_NUM_FEATURES = 2**18
_CREATED_AT = "review_creation_date"


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram ``features``. Bigrams distinguish 'no defect' from 'defect'."""
    tokenized = reviews.withColumn(
        "words", words(strip_accents("review_comment_message"))
    )
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )


def predict_bad_review(
    spark: SparkSession, source: Source, split: date = DEFAULT_SPLIT
) -> DataFrame:
    """Predict the probability of a score of 1 or 2 for each review message from ``split`` on.

    The logistic regression is trained only on earlier reviews, with no vocabulary pruning.
    """
    market = Marketplace.of(spark, source)
    reviews = market.reviews.where(
        F.col("review_score").between(1, 5) & has_message(market.rules)
    )
    reviews = _with_features(reviews.withColumn("is_bad", F.col("review_score") <= 2))
    review_date = day_of(parse_time(_CREATED_AT, market.rules.format_of(_CREATED_AT)))
    train_df = reviews.where(review_date < split).select(
        "features", F.col("is_bad").cast("double")
    )
    train_df = materialize(train_df, "review-terms")
    scoring_df = reviews.where(review_date >= split)

    base_rate = train_df.agg(F.avg("is_bad")).first()[0] or 0.0
    probability = F.lit(base_rate)
    if 0 < base_rate < 1:
        estimator = LogisticRegression(
            labelCol="is_bad",
            regParam=0.001,
            standardization=False,
            maxIter=40,
            tol=1e-3,
        )
        scoring_df = estimator.fit(train_df).transform(scoring_df)
        probability = vector_to_array("probability")[1]
    return scoring_df.select(
        "review_id", "order_id", "is_bad", probability.alias("bad_probability")
    )
