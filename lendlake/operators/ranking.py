"""Global and per-key top-N selection and row numbering, without sorting a whole table or key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.ordered import with_window_measures, sum_before


def desc_with_tiebreakers(column: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Build a deterministic sort order: ``column`` descending, then each tiebreaker ascending, with nulls last."""
    return [
        F.desc_nulls_last(column),
        *[F.asc_nulls_last(other) for other in tiebreakers if other != column],
    ]


def get_top_rows(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the highest values of ``column``."""
    return df.orderBy(*desc_with_tiebreakers(column, df.columns)).limit(limit)


def get_top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in the ``place`` column.

    Spark plans this filter as a window group limit on both sides of the shuffle, for limits up to 1,000 by default.
    Each map task therefore emits at most ``limit`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``, and all rows whose key is null."""
    deduplicated_df = get_top_per_key(
        df.filter(F.col(key).isNotNull()), [key], order_by, 1
    ).drop("place")
    return deduplicated_df.unionByName(df.filter(F.col(key).isNull()))


def numbered(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    max_rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers from 1 by a unique ascending sort key. Parallelism scales with the row count."""
    keyed_df = df.withColumn("_order", F.struct(*order_by))
    indexed_df = with_window_measures(
        keyed_df, [], ["_order"], max_rows, _before=sum_before(F.lit(1))
    )
    return indexed_df.select(*df.columns, (F.col("_before") + 1).alias(name))
