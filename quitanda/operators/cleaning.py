"""Cleaning transforms for the raw tables.

Nulls caused by data errors are imputed. Meaningful nulls, such as the delivery date of an
undelivered order, are preserved. The transforms are idempotent and never drop rows.

Medians are scalar subqueries, so Spark computes them only for jobs that read an imputed column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.config import Rules
from quitanda.functions.business import is_missing_approval
from quitanda.functions.times import (
    SECONDS_PER_HOUR,
    add_hours,
    elapsed_seconds,
    parse_time,
)
from quitanda.operators.quantiles import median
from quitanda.schemas import APPROVED_AT, ORDER_TIMES, PURCHASED_AT


def parse_order_times(orders: DataFrame, rules: Rules) -> DataFrame:
    """Parse string-typed order time columns as timestamps. Unparseable values become null."""
    string_cols = [
        name
        for name, dtype in orders.dtypes
        if name in ORDER_TIMES and dtype == "string"
    ]
    return orders.withColumns(
        {name: parse_time(name, rules.format_of(name)) for name in string_cols}
    )


def approval_lag(orders: DataFrame) -> DataFrame:
    """Return one row with the exact median hours from purchase to approval, ignoring nulls."""
    lags = orders.select(elapsed_seconds(PURCHASED_AT, APPROVED_AT).alias("lag"))
    return median(lags, "lag").select(
        F.col("value_count").alias("orders_measured"),
        (F.col("median") / SECONDS_PER_HOUR).alias("median_lag_hours"),
    )


def repair_approvals(orders: DataFrame, lag: DataFrame, rules: Rules) -> DataFrame:
    """Impute missing approval times of delivered orders as purchase time plus ``approval_lag``."""
    imputed_time = add_hours(PURCHASED_AT, lag.select("median_lag_hours").scalar())
    approved_at = F.when(is_missing_approval(rules), imputed_time).otherwise(
        F.col(APPROVED_AT)
    )
    return orders.withColumn(APPROVED_AT, approved_at)


def fill_review_texts(reviews: DataFrame, rules: Rules) -> DataFrame:
    """Fill null review titles and messages with placeholders. Empty strings are preserved."""
    return reviews.na.fill(
        {
            "review_comment_title": rules.missing_title,
            "review_comment_message": rules.missing_message,
        }
    )


def fill_categories(products: DataFrame, rules: Rules) -> DataFrame:
    """Fill null product categories with the configured placeholder."""
    return products.na.fill({"product_category_name": rules.missing_category})


def fill_nulls_from(df: DataFrame, fill_values: DataFrame) -> DataFrame:
    """Fill nulls from the matching columns of the single-row DataFrame ``fill_values``."""
    filled_cols = {
        name: F.coalesce(name, F.col("_fills")[name]) for name in fill_values.columns
    }
    with_fills = df.withColumn("_fills", fill_values.select(F.struct("*")).scalar())
    return with_fills.withColumns(filled_cols).drop("_fills")
