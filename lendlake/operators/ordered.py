"""Skew-tolerant window functions for running sums and previous or next non-null values.

A window function processes each group in a single task, which is a bottleneck only for the few skewed groups.
Those are range-partitioned into chunks by sort order. The window is evaluated within each chunk, and the values
carried across chunk boundaries are computed from one summary row per group and chunk.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.sources.scratch import materialize

# Session config for the group size below which chunking costs more than it saves.
ROWS_PER_CHUNK_SETTING = "spark.lendlake.rowsPerPiece"
_ROWS_PER_CHUNK = 200_000
# Caps the number of chunks and skewed groups, which bounds the size of the broadcast summaries.
_MAX_CHUNKS = 20_000
_SAMPLES_PER_CHUNK = 100


@dataclass(frozen=True)
class WindowMeasure:
    """An aggregate over the preceding or following rows of a group, excluding the current row."""

    value: Column
    summed: bool
    before: bool

    def over(
        self, values: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        direction = F.asc if self.before else F.desc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            F.sum(values) if self.summed else F.last(values, ignorenulls=True)
        ).over(frame)

    def of_piece(self, order: Sequence[str]) -> Column:
        if self.summed:
            return F.sum(self.value)
        agg_func = F.max_by if self.before else F.min_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order)))

    def combine(self, *partials: Column) -> Column:
        """Merge partial results, which must be ordered from nearest to farthest from the current row."""
        return (
            sum(F.coalesce(partial, F.lit(0)) for partial in partials)
            if self.summed
            else F.coalesce(*partials)
        )


def sum_before(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the group's preceding rows, or 0 if there are none."""
    return WindowMeasure(value, summed=True, before=True)


def sum_after(value: Column) -> WindowMeasure:
    """Return a measure for the sum over the group's following rows, or 0 if there are none."""
    return WindowMeasure(value, summed=True, before=False)


def last_before(value: Column) -> WindowMeasure:
    """Return a measure for the previous non-null value in the group."""
    return WindowMeasure(value, summed=False, before=True)


def first_after(value: Column) -> WindowMeasure:
    """Return a measure for the next non-null value in the group."""
    return WindowMeasure(value, summed=False, before=False)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    max_rows: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column for each measure, partitioned by ``keys`` and sorted ascending by ``order``.

    The sort key must be unique within a group, so aggregate or deduplicate first. Pass ``max_rows`` if an upper
    bound on the row count is cheap to get; a small enough bound skips skew detection.
    """
    conf = df.sparkSession.conf
    chunk_size = int(conf.get(ROWS_PER_CHUNK_SETTING, str(_ROWS_PER_CHUNK)))
    window_columns = {
        name: m.combine(m.over(m.value, keys, order)) for name, m in measures.items()
    }
    if max_rows is not None and max_rows <= chunk_size:
        return df.withColumns(window_columns)

    df = materialize(df)
    total = df.count()
    num_chunks = min(
        math.ceil(total / chunk_size),
        4 * int(conf.get("spark.sql.shuffle.partitions")),
        _MAX_CHUNKS,
    )
    group_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("long")
    skewed_groups = (
        _find_skewed_groups(df, group_hash, total, num_chunks) if num_chunks > 1 else []
    )
    if not skewed_groups:
        return df.withColumns(window_columns)
    skewed_result = _scan_in_chunks(
        df.filter(group_hash.isin(skewed_groups)), keys, order, num_chunks, measures
    )
    return skewed_result.unionByName(
        df.filter(~group_hash.isin(skewed_groups)).withColumns(window_columns)
    )


def _find_skewed_groups(
    df: DataFrame, group_hash: Column, total: int, num_chunks: int
) -> list[int]:
    """Return the hashes of groups estimated to be larger than one chunk.

    Sampling only selects the execution strategy for a group; results are exact either way.
    """
    fraction = min(1.0, _SAMPLES_PER_CHUNK * num_chunks / total)
    sample_counts = (
        df.select(group_hash.alias("group"))
        .sample(fraction, seed=0)
        .groupBy("group")
        .count()
    )
    skewed_groups = sample_counts.filter(
        F.col("count") > fraction * total / num_chunks
    ).orderBy(F.desc("count"))
    return [row.group for row in skewed_groups.take(num_chunks)]


def _scan_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_chunks: int,
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    # Range boundaries come from sampling, so materialize the result to keep chunk IDs stable.
    partitioned = df.repartitionByRange(num_chunks, *keys, *order)
    chunks = materialize(partitioned.withColumn("_piece", F.spark_partition_id()))
    chunk_keys = ["_piece", *keys]
    summaries = chunks.groupBy(*chunk_keys).agg(
        *[m.of_piece(order).alias(name) for name, m in measures.items()]
    )
    carryover = summaries.withColumns(
        {name: m.over(F.col(name), keys, ["_piece"]) for name, m in measures.items()}
    )
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*chunk_keys).alias("_part")
    joined = chunks.select("*", join_key).join(
        F.broadcast(carryover.select(join_key, *measures)), "_part", "left"
    )
    combined = [
        m.combine(m.over(m.value, chunk_keys, order), F.col(name)).alias(name)
        for name, m in measures.items()
    ]
    return joined.select(*df.columns, *combined)
