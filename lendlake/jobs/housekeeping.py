"""File maintenance jobs for warehouse tables."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.schemas import TRANSACTION_MONTH
from lendlake.sources.parallelism import get_size_on_disk
from lendlake.sources.warehouse import Warehouse

_MEGABYTE = 1024 * 1024


def adopt(warehouse: Warehouse, table: str, parquet: str) -> None:
    """Create a table from existing Parquet data without copying it."""
    warehouse[table].adopt(parquet)


def compact(warehouse: Warehouse, table: str, file_megabytes: int = 128) -> None:
    """Compact the small files left by frequent loads and merge the table's overlays into its data files.

    ``card_transactions`` is partitioned by month, so later deletes and updates rewrite only the affected partitions.
    """
    target_bytes = file_megabytes * _MEGABYTE

    def find_small_file_folders(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("_folder")
            .agg(F.max("_file_size").alias("size"))
            .filter(F.col("size") < target_bytes // 2)
        )

    def repartition_to_target_size(df: DataFrame) -> DataFrame:
        return df.repartition(max(1, math.ceil(get_size_on_disk(df) / target_bytes)))

    if table == "card_transactions":
        warehouse[table].rewrite(
            _find_misaligned_month_folders,
            lambda df: df,
            partition_by=TRANSACTION_MONTH,
        )
    else:
        warehouse[table].rewrite(find_small_file_folders, repartition_to_target_size)


def _find_misaligned_month_folders(rows: DataFrame) -> DataFrame:
    """Return folders that are not partitioned by month or that share a month with another folder."""
    folders_df = (
        rows.select("_folder")
        .distinct()
        .withColumn("month", F.regexp_extract("_folder", "/part=([^/]+)$", 1))
    )
    folders_df = folders_df.withColumn(
        "pieces", F.count("*").over(Window.partitionBy("month"))
    )
    return folders_df.filter((F.col("month") == "") | (F.col("pieces") > 1))


def superseded_files(warehouse: Warehouse, table: str) -> list[str]:
    """List files referenced only by earlier table versions. Erased values remain on disk until these are deleted.

    Delete them only after active readers have finished and the table's streams have caught up.
    """
    return warehouse[table].superseded_files()
