"""Business rule expressions for orders, deliveries, freight, payments and complaints.

All expressions expect the standard column names and parsed order timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quitanda.config import (
    SINGLE_PAYMENT_LABEL,
    IN_INSTALMENTS_LABEL,
    LATE_LABEL,
    ON_TIME_LABEL,
    Rules,
)
from quitanda.functions import ColumnOrName, as_column, null_to_false
from quitanda.functions.times import elapsed_days
from quitanda.schemas import APPROVED_AT, DELIVERED_AT, ESTIMATED_AT, PURCHASED_AT


def is_delivered(rules: Rules) -> Column:
    """Check whether the order has the delivered status."""
    return F.col("order_status") == rules.delivered_status


def is_abandoned(rules: Rules) -> Column:
    """Check whether the order has an abandoned status. False for a null status."""
    return null_to_false(F.col("order_status").isin(*rules.abandoned_statuses))


def is_open(rules: Rules) -> Column:
    """Check whether the order is neither delivered nor abandoned. True for a null status."""
    return ~null_to_false(is_delivered(rules)) & ~is_abandoned(rules)


def is_missing_approval(rules: Rules) -> Column:
    """Flag delivered orders with no approval timestamp, since delivery requires approval."""
    return F.col(APPROVED_AT).isNull() & is_delivered(rules)


def lead_days() -> Column:
    """Return the lead time from purchase to delivery in whole days."""
    return elapsed_days(PURCHASED_AT, DELIVERED_AT)


def delay_days() -> Column:
    """Return whole days from estimated to actual delivery, negative when early."""
    return elapsed_days(ESTIMATED_AT, DELIVERED_AT)


def is_late(delay: ColumnOrName, rules: Rules) -> Column:
    """Check whether the delay exceeds the grace period. False for a null delay."""
    return null_to_false(as_column(delay) > rules.grace_days)


def lateness_label(late_flag: ColumnOrName) -> Column:
    """Map a late flag to its report label."""
    late_flag = as_column(late_flag)
    return F.when(late_flag, LATE_LABEL).when(~late_flag, ON_TIME_LABEL)


def freight_ratio() -> Column:
    """Return an item's freight-to-price ratio, or null if the price is 0."""
    return F.try_divide("freight_value", "price")


def is_high_freight(ratio: ColumnOrName, rules: Rules) -> Column:
    """Check whether the freight ratio is at or above the threshold. False for a null ratio."""
    return null_to_false(as_column(ratio) >= rules.high_freight_ratio)


def is_card_payment(rules: Rules) -> Column:
    """Check whether the payment was made by credit card."""
    return F.col("payment_type") == rules.card_type


def is_long_receivable(rules: Rules) -> Column:
    """Flag card payments with at least ``rules.long_instalments`` instalments."""
    return is_card_payment(rules) & (
        F.col("payment_installments") >= rules.long_instalments
    )


def instalment_label() -> Column:
    """Label a payment as single or in instalments. Zero or null instalments count as single."""
    return F.when(F.col("payment_installments") > 1, IN_INSTALMENTS_LABEL).otherwise(
        SINGLE_PAYMENT_LABEL
    )


def has_message(rules: Rules) -> Column:
    """Check whether the review message is neither null nor the placeholder."""
    return F.col("review_comment_message") != rules.missing_message


def is_complaint(rules: Rules) -> Column:
    """Check whether the review has the complaint score and a message."""
    return (F.col("review_score") == rules.complaint_score) & has_message(rules)
