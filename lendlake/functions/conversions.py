"""Strict conversion of strings to Spark data types.

Spark's casts are far more permissive than the input formats: ``yes`` casts to a boolean, ``2025`` to a date and
``T10:00:00`` to 10:00 today. Each value is therefore validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]{1,4})?"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LOCAL_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?"
)
_PATTERNS_BY_TYPE = {
    LongType: _NUMBER_PATTERN,
    DecimalType: _NUMBER_PATTERN,
    BooleanType: "true|false",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _LOCAL_TIMESTAMP_PATTERN,
    TimestampType: _LOCAL_TIMESTAMP_PATTERN + r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike with ``$``, a trailing newline is rejected."""
    return text.rlike(rf"\A(?:{pattern})\z")


def try_convert(text: Column, data_type: DataType) -> Column:
    """Cast a string to the given type, returning null if it is invalid.

    Numbers are rounded half away from zero to the type's scale; timestamps are truncated to microseconds.
    """
    if isinstance(data_type, StringType):
        return text
    validated = F.when(is_full_match(text, _PATTERNS_BY_TYPE[type(data_type)]), text)
    if isinstance(data_type, LongType):
        validated = validated.try_cast("decimal(38,0)")
    elif isinstance(data_type, TimestampType):
        # Spark only parses a zone offset after seconds, so add them if they are missing.
        validated = F.regexp_replace(validated, r"\A(.{16})(?!:)", "$1:00")
    return validated.try_cast(data_type.simpleString())


def nullify_tokens(text: Column, null_tokens: tuple[str, ...]) -> Column:
    """Replace strings that exactly match a missing-value placeholder with null."""
    return F.when(~text.isin(*null_tokens), text) if null_tokens else text


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator)


def exact_mean(column: Column | str) -> Column:
    """Aggregate the mean as the exact sum divided by the count. ``avg`` limits decimals to four extra places."""
    return safe_divide(F.sum(column), F.count(column))
