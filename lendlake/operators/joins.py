"""Joins that tolerate skewed join keys, including a high proportion of nulls.

The right side is always reduced to one row per key first. Spark broadcasts it if it is below the session's
broadcast threshold; otherwise adaptive query execution (AQE) splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. Grouping by the join keys just before or after the join would therefore silently
    disable skew handling. Wrapping the keys in no-op expressions avoids both cases at no cost to a broadcast join.
    """
    key_exprs = {key: F.greatest(key, key) for key in keys}
    return df.join(lookup_df.withColumns(key_exprs), list(keys), how).withColumns(
        key_exprs
    )


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return lookup_join(left, right.select(key).distinct(), [key], "left_semi").select(
        *left.columns
    )


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose key is not in ``right``. Null keys never match, so those rows are kept."""
    return lookup_join(left, right.select(key).distinct(), [key], "left_anti").select(
        *left.columns
    )


def intersect_keys(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys present in both DataFrames, without shuffling the rows of ``large_df``.

    Spark pushes the filter down to the scan of ``large_df`` if the keys of ``small_df`` can be broadcast, and
    otherwise shuffles only distinct keys.
    """
    return (
        large_df.select(key)
        .distinct()
        .join(small_df.select(key).distinct(), key, "left_semi")
    )


def flag_matches(
    left: DataFrame, right: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``right``."""
    right_keys = right.select(key).distinct().withColumn(flag_column, F.lit(True))
    return lookup_join(left, right_keys, [key]).select(
        *left.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )
