"""Predict delivery lead time and late-delivery risk at purchase time.

Lead times are skewed, so they are log-transformed. Destination, season and seller are target
encoded as *effects*: the mean residual of their training orders, shrunk towards zero for small
samples. The encodings are computed with joins and aggregations, so the feature vector stays small
regardless of seller cardinality, and unseen values encode as zero.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.functions import null_to_false
from quitanda.functions.business import is_open
from quitanda.functions.numbers import sum_or_zero
from quitanda.functions.times import day_of, elapsed_hours
from quitanda.marketplace import Marketplace, Source
from quitanda.models import DEFAULT_SPLIT
from quitanda.operators.aggregates import union_by_name
from quitanda.operators.joins import join_dimension
from quitanda.schemas import DELIVERED_AT, ESTIMATED_AT, PRODUCTS, PURCHASED_AT
from quitanda.sources.parquet import materialize

FEATURES = (
    "promise",
    "no_promise",
    "destination_effect",
    "season_effect",
    "mean_seller_effect",
    "worst_seller_effect",
    "local_share",
    "weight",
    "freight",
)

# Smoothing strength: an encoding based on this many orders is shrunk by half.
_PRIOR_ORDERS = 10
# Number of training folds. Orders to be scored are assigned to one extra fold.
_FOLDS = 10
# Just enough regularization to keep the fit well defined when features are collinear.
_REG_PARAM = 1e-5


def _log_size(value: Column) -> Column:
    """Return ``log1p(value)``, treating negative and null values as zero."""
    return F.log1p(F.greatest(value, F.lit(0)))


def _state_code(column: str) -> Column:
    return F.upper(F.trim(column))


def _with_target_encoding(
    df: DataFrame, fit_df: DataFrame, key: str, residual: Column
) -> DataFrame:
    """Add ``KEY_effect``: the smoothed mean ``residual`` of the ``fit_df`` rows with the same key.

    The residual is null outside the training set. Training rows are encoded out of fold to prevent
    target leakage, which would make the model overfit rare keys.
    """

    def encode_fold(fold: int) -> Column:
        out_of_fold = F.when(F.col("fold") != fold, residual)
        return sum_or_zero(out_of_fold) / (F.count(out_of_fold) + _PRIOR_ORDERS)

    effects = fit_df.groupBy(key).agg(
        F.array(*map(encode_fold, range(_FOLDS + 1))).alias("effects")
    )
    df = join_dimension(df, effects, key, "left", keys_from=fit_df)
    fold_effect = F.coalesce(F.get("effects", "fold"), F.lit(0.0))
    return df.withColumn(f"{key}_effect", fold_effect).drop("effects")


def _order_features(
    market: Marketplace, orders: DataFrame, is_training: Column
) -> DataFrame:
    """Build labels and features from the order and customer records."""
    orders = market.with_state(orders).select(
        "order_id",
        "lead_time_dias",
        "entregue_atrasado",
        is_training.alias("is_training"),
        F.when(is_training, F.pmod(F.hash("order_id"), _FOLDS))
        .otherwise(_FOLDS)
        .alias("fold"),
        F.when(is_training, _log_size(F.col("lead_time_dias"))).alias("log_lead"),
        _state_code("customer_state").alias("destination"),
        F.month(PURCHASED_AT).alias("season"),
        _log_size(elapsed_hours(PURCHASED_AT, ESTIMATED_AT) / 24).alias("promise"),
        F.isnull(ESTIMATED_AT).cast("double").alias("no_promise"),
    )
    materialized = materialize(orders, "order-features")
    global_mean = materialized.agg(F.avg("log_lead")).first()[0] or 0.0
    orders = materialized = materialized.withColumn(
        "excess", F.col("log_lead") - global_mean
    )
    for key in ("destination", "season"):
        orders = _with_target_encoding(orders, materialized, key, F.col("excess"))
    return orders


def _shipment_features(market: Marketplace, orders: DataFrame) -> DataFrame:
    """Aggregate seller effects, in-state shipment share, weight and freight per order."""
    weights = market.raw[PRODUCTS].select("product_id", "product_weight_g")
    origins = market.sellers.select(
        "seller_id", _state_code("seller_state").alias("origin")
    )
    residual = F.col("excess") - F.col("destination_effect") - F.col("season_effect")
    order_residuals = orders.withColumn("unexplained", residual)

    items = join_dimension(market.items, weights, "product_id", "left")
    items = join_dimension(
        items, origins.distinct(), "seller_id", "left", keys_from=market.items
    )
    shipments = (
        join_dimension(items, order_residuals, "order_id", keys_from=market.items)
        .groupBy("order_id", "fold", F.col("seller_id").alias("seller"))
        .agg(
            F.max("unexplained").alias("unexplained"),
            F.max(null_to_false(F.col("origin") == F.col("destination"))).alias(
                "is_local"
            ),
            F.sum("product_weight_g").alias("grams"),
            F.sum("freight_value").alias("freight"),
        )
    )
    shipments = materialize(shipments, "shipments")
    return (
        _with_target_encoding(shipments, shipments, "seller", F.col("unexplained"))
        .groupBy("order_id")
        .agg(
            F.avg("seller_effect").alias("mean_seller_effect"),
            F.max("seller_effect").alias("worst_seller_effect"),
            F.avg(F.col("is_local").cast("double")).alias("local_share"),
            _log_size(F.sum("grams")).alias("weight"),
            _log_size(F.sum("freight")).alias("freight"),
        )
    )


def delivery_examples(
    market: Marketplace, orders: DataFrame, is_training: Column
) -> DataFrame:
    """Return each order with its labels, ``is_training`` flag and ``features`` vector.

    Features use only data available at purchase time and the labels of training orders.
    """
    orders = _order_features(market, orders, is_training)
    examples = orders.join(_shipment_features(market, orders), "order_id", "left")
    examples = materialize(examples.na.fill(0.0, list(FEATURES)), "delivery-examples")
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )


def _deliveries_with_lead_time(market: Marketplace) -> DataFrame:
    return market.deliveries.where(F.col("lead_time_dias").isNotNull())


def _historical_examples(market: Marketplace, split: date) -> DataFrame:
    return delivery_examples(
        market, _deliveries_with_lead_time(market), day_of(PURCHASED_AT) < split
    )


def _fit_and_score(examples: DataFrame, label: Column, family: str) -> DataFrame:
    """Fit a GLM on the training orders and return the remaining orders with a ``prediction``."""
    train_df = examples.where("is_training").select("features", label.alias("label"))
    scoring_df = examples.where(~F.col("is_training"))
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring_df.withColumn("prediction", F.lit(min_label or 0.0))
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_REG_PARAM, tol=1e-3
    )
    clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    return (
        estimator.fit(train_df).transform(scoring_df).withColumn("prediction", clipped)
    )


def predict_late_delivery(
    spark: SparkSession, source: Source, split: date = DEFAULT_SPLIT
) -> DataFrame:
    """Return the late probability and actual outcome for deliveries purchased from ``split`` on."""
    examples = _historical_examples(Marketplace.of(spark, source), split)
    return _fit_and_score(
        examples, F.col("entregue_atrasado").cast("double"), "binomial"
    ).select(
        "order_id",
        F.col("entregue_atrasado").alias("is_late"),
        F.col("prediction").alias("late_probability"),
    )


def predict_lead_time(
    spark: SparkSession, source: Source, split: date = DEFAULT_SPLIT
) -> DataFrame:
    """Return the predicted and actual lead time for deliveries purchased from ``split`` on."""
    examples = _historical_examples(Marketplace.of(spark, source), split)
    return _fit_and_score(examples, F.col("log_lead"), "gaussian").select(
        "order_id", "lead_time_dias", F.expm1("prediction").alias("predicted_days")
    )


def open_order_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the late-delivery probability of each open order, training on all deliveries."""
    market = Marketplace.of(spark, source)
    # Treat any order with a delivery timestamp as delivered, regardless of its status.
    open_orders = market.orders.where(
        is_open(market.rules) & F.isnotnull(PURCHASED_AT) & F.isnull(DELIVERED_AT)
    )
    orders = union_by_name([_deliveries_with_lead_time(market), open_orders])
    examples = delivery_examples(market, orders, F.col("lead_time_dias").isNotNull())
    scored = _fit_and_score(
        examples, F.col("entregue_atrasado").cast("double"), "binomial"
    )
    return scored.select("order_id", F.col("prediction").alias("late_probability"))
