"""Tune parallelism for inputs whose size on disk is a poor estimate of their processing cost."""

import math
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from lendlake.session import with_settings

# Minimum compressed size worth repartitioning, and Spark's minimum split size.
_MIN_REPARTITION_BYTES = 256 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
# More tasks for such small inputs would only produce tiny output files.
_MAX_TASKS = 16
_MAX_SKETCHES = 8192
_OPEN_COST_BYTES = 32 * 1024
# Twice the maxPartitionBytes set by build_small_files_session.
LARGE_FILE_BYTES = 64 * 1024 * 1024


def get_size_on_disk(scan_df: DataFrame) -> int:
    """Return the total size in bytes of a scan's input files, using statistics from Spark's file listing."""
    sources = scan_df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def repartition_small_table(
    df: DataFrame, scan_df: DataFrame | None = None, enough_splits: int = _MAX_TASKS
) -> DataFrame:
    """Repartition a small table across cores before expensive per-row work, such as parsing.

    JSON compresses so well that even a table too small to split is costly to process. A table with a split for each
    core, or with ``enough_splits``, is not shuffled. If ``df`` is not a plain file scan, pass its scan as ``scan_df``.
    """
    scan_df = df if scan_df is None else scan_df
    num_tasks = min(df.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS)
    is_small = (
        _MIN_REPARTITION_BYTES
        < get_size_on_disk(scan_df)
        < min(num_tasks, enough_splits) * _MIN_SPLIT_BYTES
    )
    return (
        df.repartition(num_tasks)
        if is_small and len(scan_df.inputFiles()) < num_tasks
        else df
    )


def repartition_large_files(
    scan_df: DataFrame, unsplittable_bytes: Column
) -> DataFrame:
    """Rebalance records from large, unsplittable files across tasks before expensive processing.

    ``unsplittable_bytes`` should come from the scan's file metadata, so that only one union branch reads each file.
    """
    if get_size_on_disk(scan_df) <= LARGE_FILE_BYTES:
        return scan_df
    is_large = unsplittable_bytes > LARGE_FILE_BYTES
    return scan_df.filter(~is_large).unionByName(
        scan_df.filter(is_large).hint("rebalance")
    )


def estimate_num_tasks(spark: SparkSession, files: int, size: int) -> int:
    """Estimate the task count from file count and total compressed size. Large inputs may get more tasks than cores."""
    num_cores = min(
        spark.sparkContext.defaultParallelism,
        (size + files * _OPEN_COST_BYTES) // _MIN_REPARTITION_BYTES,
    )
    return max(min(max(num_cores, math.ceil(2 * size / LARGE_FILE_BYTES)), files), 1)


def unpack_files(
    spark: SparkSession, files: pa.Table, unpack: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Unpack a page of files with parallelism based on ``size_bytes``, rebalancing the output of large files."""
    sizes = files["size_bytes"].to_numpy()
    files_df = spark.createDataFrame(files).repartition(
        estimate_num_tasks(spark, len(sizes), int(sizes.sum()))
    )
    if sizes.max() <= LARGE_FILE_BYTES:
        return unpack(files_df)
    is_large = files_df.size_bytes > LARGE_FILE_BYTES
    return unpack(files_df.filter(~is_large)).unionByName(
        unpack(files_df.filter(is_large)).hint("rebalance")
    )


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Cap the partition count of a large scan, since a single task merges a group's sketches from all partitions."""
    return df.coalesce(_MAX_SKETCHES)


def build_small_files_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for reading many small, compressed files, balancing tasks by size rather than file count."""
    return with_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
            "spark.sql.files.openCostInBytes": str(_OPEN_COST_BYTES),
            "spark.sql.files.maxPartitionBytes": "32m",
            **(settings or {}),
        },
    )
