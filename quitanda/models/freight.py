"""Linear regression of item freight cost on weight, volume and price."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quitanda.marketplace import Marketplace, Source
from quitanda.operators.joins import join_dimension

TERMS = ("weight_kg", "volume_litres", "price")

# Terms are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def freight_cost_model(spark: SparkSession, source: Source) -> DataFrame:
    """Return ordinary least-squares coefficients for freight, all null if the fit is not unique.

    Means and covariances are aggregated in a single pass over the items. Only the resulting 3x3
    system is solved on the driver.
    """
    market = Marketplace.of(spark, source)
    cubic_cm = (
        F.col("product_length_cm")
        * F.col("product_height_cm")
        * F.col("product_width_cm")
    )
    product_sizes = market.products.select(
        "product_id",
        (F.col("product_weight_g") / 1000).alias("weight_kg"),
        (cubic_cm / 1000).alias("volume_litres"),
    )
    valid_items = market.items.where(
        F.isnotnull("price") & F.isnotnull("freight_value")
    )
    columns = (*TERMS, "freight_value")
    moments_df = join_dimension(valid_items, product_sizes, "product_id").agg(
        F.count("*").alias("rows"),
        F.array(*(F.avg(name) for name in columns)).alias("means"),
        F.array(*(F.min(term) < F.max(term) for term in TERMS)).alias("varies"),
        F.array(*(F.covar_pop(a, b) for a in TERMS for b in columns)).alias(
            "covariances"
        ),
    )
    moments = moments_df.first()
    coefficients = zip(("intercept", *TERMS), _solve_least_squares(moments))
    rows = (
        F.struct(F.lit(term), F.lit(value).cast("double"))
        for term, value in coefficients
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*rows)).alias("term", "coefficient"),
        F.lit(moments.rows).cast("long").alias("item_rows"),
    )


def _solve_least_squares(moments: Row) -> list[float | None]:
    null_coefficients = [None] * (len(TERMS) + 1)
    if not all(moments.varies):
        return null_coefficients
    covariances = np.reshape(moments.covariances, (len(TERMS), -1))
    cov_xx = covariances[:, :-1]
    cov_xy = covariances[:, -1]
    stddevs = np.sqrt(np.diag(cov_xx))
    correlations = cov_xx / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations).min() < _COLLINEARITY_TOLERANCE:
        return null_coefficients
    slopes = np.linalg.solve(correlations, cov_xy / stddevs) / stddevs
    return [float(moments.means[-1] - slopes @ moments.means[:-1]), *slopes.tolist()]
