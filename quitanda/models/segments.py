"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.analytics.customers import compute_rfm_metrics
from quitanda.marketplace import Marketplace, Source


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Assign each buyer a k-means ``segment``, numbered from lowest to highest spend.

    Frequency and monetary value are long-tailed, so they are log-transformed. All three features
    are standardised so that none dominates because of its scale.
    """
    rfm = compute_rfm_metrics(Marketplace.of(spark, source))
    features = [
        F.col("recency_days").cast("double"),
        F.log1p("frequency"),
        F.log1p(F.greatest("monetary", F.lit(0.0))),
    ]
    means, stddevs = rfm.agg(
        F.array(*(F.avg(feature) for feature in features)),
        F.array(
            *(
                F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
                for feature in features
            )
        ),
    ).first()
    scaled_features = [
        (x - mean) / stddev
        for x, mean, stddev in zip(features, means, stddevs)
        if stddev
    ]
    if not scaled_features:
        return rfm.withColumn("segment", F.lit(0))

    kmeans = KMeans(k=segments, seed=0, maxIter=100, tol=0.01)
    model = kmeans.fit(
        rfm.select(array_to_vector(F.array(*scaled_features)).alias("features"))
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda c: c[::-1],
    )
    distances = [
        sum((x - c) * (x - c) for x, c in zip(scaled_features, centroid))
        for centroid in centroids
    ]
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    with_distances = rfm.withColumn("distances", F.array(*distances))
    return with_distances.select(
        *rfm.columns, nearest_index.cast("int").alias("segment")
    )
