"""Fraud signals derived from payment status, card and amount.

Failure has two definitions. User features count only the exact status ``fail``; history features
and monitors treat any non-approved status as a failure.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.basics import flag

# Successful payment statuses, and card types that are not linked to a bank account.
APPROVED_STATUSES = ("success", "approved")
PREPAID_CARD_TYPES = ("prepaid", "virtual")

# Amounts below this are typical of card testing.
MICRO_PAYMENT_LIMIT = 2.0

# Epsilon added to the mean amount to avoid division by zero.
MEAN_AMOUNT_OFFSET = 0.001


def is_fail(status: Column) -> Column:
    """Return 1 if the status is exactly ``fail``."""
    return flag(status == "fail")


def is_success(status: Column) -> Column:
    """Return 1 if the status is exactly ``success``."""
    return flag(status == "success")


def not_approved(status: Column, approved: Sequence[str] = APPROVED_STATUSES) -> Column:
    """Return 1 if the lowercased status is not in ``approved``. Null counts as a failure."""
    return 1 - flag(F.lower(status).isin(*approved))


def is_cvv_error(error_group: Column, keyword: str = "cvv") -> Column:
    """Return 1 if the lowercased error group contains the CVV keyword."""
    return flag(F.lower(error_group).contains(keyword))


def is_prepaid_card(
    card_type: Column, prepaid_types: Sequence[str] = PREPAID_CARD_TYPES
) -> Column:
    """Return 1 for prepaid and virtual cards, ignoring case."""
    return flag(F.lower(card_type).isin(*prepaid_types))


def is_micro_payment(amount: Column, limit: float = MICRO_PAYMENT_LIMIT) -> Column:
    """Return 1 if the amount is strictly below ``limit``, including zero amounts and refunds."""
    return flag(amount < limit)


def is_round_amount(amount: Column) -> Column:
    """Return 1 if the amount has no fractional part."""
    return flag(amount % 1 == 0)


def ratio_to_mean(
    amount: Column, total: Column, count: Column, offset: float = MEAN_AMOUNT_OFFSET
) -> Column:
    """Divide the amount by the mean (``total / count``) plus ``offset``; null if undefined."""
    return F.try_divide(amount, F.try_divide(total, count) + offset)
