"""Forecast daily orders by state.

Most states have too few daily orders to estimate their own trend or weekly seasonality. Both are
therefore fitted nationally, and the forecast is allocated to states by their share of orders. The
full history is used, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quitanda.functions.numbers import sum_or_zero
from quitanda.functions.times import day_of
from quitanda.marketplace import Marketplace, Source
from quitanda.operators.aggregates import grand_total, union_by_name
from quitanda.schemas import PURCHASED_AT
from quitanda.sources.parquet import materialize

# Half-lives in days. Order volume changes faster than state shares.
_VOLUME_HALF_LIFE = 56
_SHARE_HALF_LIFE = 180
# The slope is shrunk by half when the within-weekday standard deviation of the dates equals this
# many days. Shrinkage decreases as the history grows.
_TREND_SHRINKAGE_DAYS = 7


def _weight(start: date, half_life: int) -> Column:
    return F.pow(2.0, F.datediff("purchase_date", F.lit(start)) / half_life)


def _fit_national_model(history: DataFrame, start: date) -> DataFrame:
    """Fit the national trend by weighted least squares, along with day-of-week seasonality.

    Returns a single struct with the ``level`` at ``start``, the daily ``slope``, and the seasonal
    factors in ``weekdays``.
    """
    date_range = F.sequence(F.min("purchase_date"), F.lit(start - timedelta(days=1)))
    calendar = history.agg(date_range.alias("days")).select(
        F.explode("days").alias("purchase_date")
    )
    daily = (
        union_by_name([history, calendar])
        .groupBy("purchase_date")
        .agg(sum_or_zero("orders").alias("orders"))
        .withColumn("weight", _weight(start, _VOLUME_HALF_LIFE))
    )

    def weighted_mean(value: Column, condition: Column | None = None) -> Column:
        weight = (
            F.col("weight") if condition is None else F.when(condition, F.col("weight"))
        )
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    orders = F.col("orders")
    day = F.datediff("purchase_date", F.lit(start)).cast("double")
    weekday = F.weekday("purchase_date")
    # Center dates within each weekday so that weekly seasonality does not bias the trend.
    window = Window.partitionBy(weekday)
    mean_day = F.try_divide(
        F.sum(F.col("weight") * day).over(window), F.sum("weight").over(window)
    )
    daily = daily.withColumn("offset", day - mean_day)
    offset = F.col("offset")
    slope = weighted_mean(offset * orders) / (
        weighted_mean(offset * offset) + _TREND_SHRINKAGE_DAYS**2
    )
    factors = [
        F.try_divide(weighted_mean(orders, weekday == i), weighted_mean(orders))
        for i in range(7)
    ]
    return daily.agg(
        F.struct(
            (weighted_mean(orders) - slope * weighted_mean(day)).alias("level"),
            slope.alias("slope"),
            F.array(*(F.coalesce(factor, F.lit(1.0)) for factor in factors)).alias(
                "weekdays"
            ),
        )
    )


def forecast_daily_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return forecast and actual daily orders by state for the reporting period's last month.

    The model is fitted only on data before that month.
    """
    market = Marketplace.of(spark, source)
    end = market.rules.last_day
    start = end.replace(day=1)
    counts = (
        market.with_customer(market.orders, "customer_state")
        .groupBy("customer_state", day_of(PURCHASED_AT))
        .count()
        .toDF("estado", "purchase_date", "orders")
    )
    counts = materialize(counts, "daily-orders")
    history = counts.where(F.col("purchase_date") < start)

    volume = F.sum(F.col("orders") * _weight(start, _SHARE_HALF_LIFE))
    states = history.groupBy("estado").agg(volume.alias("volume"))
    state_days = (
        states.withColumn("share", F.try_divide("volume", grand_total("volume")))
        .withColumn("model", _fit_national_model(history, start).scalar())
        .withColumn("purchase_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
    )
    trend = F.col("model.level") + F.col("model.slope") * F.datediff(
        "purchase_date", F.lit(start)
    )
    forecast = (
        F.col("share") * trend * F.col("model.weekdays")[F.weekday("purchase_date")]
    )
    return state_days.join(counts, ["estado", "purchase_date"], "left").select(
        "estado",
        "purchase_date",
        F.coalesce("orders", F.lit(0)).alias("actual_orders"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_orders"),
    )
