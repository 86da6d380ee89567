"""Insert-only merges and upserts. As in SQL, null keys never match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.joins import lookup_join, intersect_keys


def find_new_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not in the target, i.e. the rows an insert-only merge would add."""
    return lookup_join(
        source, intersect_keys(target, source, key), [key], "left_anti"
    ).select(*source.columns)


def get_upserted_rows(
    target: DataFrame, changes: DataFrame, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the rows ``upsert`` would update or insert, reading only the key and ``keep`` columns of the target."""
    matched = lookup_join(
        target.select(key, F.struct(*keep).alias("_old")),
        changes.select(key),
        [key],
        "left_semi",
    )
    merged = changes.join(matched, key, "left")
    preserved = {
        name: F.when(F.col("_old").isNull(), F.col(name)).otherwise(F.col("_old")[name])
        for name in keep
    }
    return merged.withColumns(preserved).select(*target.columns)


def upsert(
    target: DataFrame, changes: DataFrame, key: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the result of upserting ``changes``, which must have the target's columns and at most one row per key.

    Every matched target row is overwritten with the new values, including nulls, except in the ``keep`` columns.
    """
    update_columns = [
        name for name in target.columns if name != key and name not in keep
    ]
    updates = changes.filter(F.col(key).isNotNull()).select(
        key, F.struct(*update_columns).alias("_new")
    )
    is_matched = F.col("_new").isNotNull()
    merged = lookup_join(target, updates, [key]).withColumns(
        {
            name: F.when(is_matched, F.col("_new")[name]).otherwise(F.col(name))
            for name in update_columns
        }
    )
    return merged.select(*target.columns).unionByName(
        find_new_rows(target, changes, key)
    )
