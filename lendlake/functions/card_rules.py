"""Data quality predicates on typed card transaction columns. They never evaluate to null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.conversions import is_full_match

ALLOWED_CURRENCIES = ("USD",)
OUTLIER_THRESHOLD = 10_000
PURCHASE, REFUND = "PURCHASE", "REFUND"


def is_missing(column: str) -> Column:
    """Check whether the column is null. An empty string does not count as missing."""
    return F.col(column).isNull()


def is_invalid_amount() -> Column:
    """Check whether the amount is null, zero or negative."""
    return is_missing("amount") | (F.col("amount") <= 0)


def is_outlier_amount(threshold: int = OUTLIER_THRESHOLD) -> Column:
    """Check whether the amount exceeds the threshold, regardless of currency."""
    return F.col("amount").isNotNull() & (F.col("amount") > threshold)


def is_invalid_currency(
    allowed_currencies: Sequence[str] = ALLOWED_CURRENCIES,
) -> Column:
    """Check whether the currency is null or does not exactly match an allowed code."""
    return is_missing("currency") | ~F.col("currency").isin(*allowed_currencies)


def is_malformed_card() -> Column:
    """Check whether the card number is non-null but is empty or contains anything other than ASCII digits."""
    return F.col("card_number").isNotNull() & ~is_full_match(
        F.col("card_number"), "[0-9]++"
    )


def is_approved(transaction_type: str) -> Column:
    """Check whether the row is an approved transaction of exactly the given type."""
    return F.col("approved").eqNullSafe(True) & F.col("transaction_type").eqNullSafe(
        transaction_type
    )
