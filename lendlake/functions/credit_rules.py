"""Business rules shared by the credit reports: customer identity, delinquency and reporting bands."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment statuses, from best to worst.
ON_TIME, LATE, DEFAULT = STATUSES = ("On Time", "Late", "Default")

# Band labels keyed by inclusive lower bound. Nulls and values below the lowest bound are "unknown".
PAST_DUE_BANDS = {0: "0", 1: "1-30", 31: "31-60", 61: "61-90", 91: "91+"}
AGE_BANDS = {18: "18-29", 30: "30-44", 45: "45-59", 60: "60+"}
INCOME_BANDS = {float("-inf"): "low", 50_000: "middle", 100_000: "high"}


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address for use as the customer key. Return null if the result is empty."""
    trimmed = F.trim(email)
    return F.when(trimmed != "", F.lower(trimmed))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number. Return null for placeholders without a non-zero digit."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    return F.when(digits.rlike("[1-9]"), digits)


def is_delinquent() -> Column:
    """Check whether the status is Late or Default. Days past due are reported independently and are ignored."""
    return F.col("payment_status").isin(LATE, DEFAULT)


def monthly_spend() -> Column:
    """Return the customer's monthly transaction count multiplied by the average transaction amount."""
    return F.col("monthly_transactions") * F.col("avg_transaction_amount")


def age_on(as_of: date, birth_date: Column) -> Column:
    """Return the age in completed years as of the given date."""
    is_before_birthday = (
        F.month(birth_date) * 100 + F.dayofmonth(birth_date)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def assign_band(value: Column, bands: Mapping[float, str]) -> Column:
    """Return the label of the band with the highest lower bound that does not exceed the value."""
    label = F.lit("unknown")
    for lower_bound in sorted(bands):
        label = F.when(value >= lower_bound, bands[lower_bound]).otherwise(label)
    return label
