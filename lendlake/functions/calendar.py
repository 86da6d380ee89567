"""UTC date and time helpers that use epoch arithmetic to stay independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def resolve_utc_now(now: datetime | None = None) -> datetime:
    """Return ``now`` in UTC, defaulting to the current time. Naive datetimes are treated as UTC."""
    if now is None:
        return datetime.now(UTC)
    return now.astimezone(UTC) if now.tzinfo else now.replace(tzinfo=UTC)


def subtract_years(timestamp: datetime, years: int) -> datetime:
    """Subtract calendar years, clamping 29 February to the 28th in non-leap years."""
    try:
        return timestamp.replace(year=timestamp.year - years)
    except ValueError:
        return timestamp.replace(year=timestamp.year - years, day=28)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor_div(F.unix_micros(timestamp), MICROS_PER_HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_micros(hour * MICROS_PER_HOUR)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return hour_start(epoch_hour(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(
        floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")
