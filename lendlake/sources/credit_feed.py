"""Read and write the credit feed: plain or gzip JSON Lines files with one credit record per line."""

import io
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lendlake.functions.json_values import json_null_to_sql_null
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import with_window_measures, sum_before
from lendlake.schemas import CREDIT_COLUMNS, CREDIT_FIELDS
from lendlake.sources.filesystem import literal, source_file_name
from lendlake.sources.landing import HIDDEN_PREFIXES, list_files, open_file
from lendlake.sources.parallelism import (
    repartition_large_files,
    build_small_files_session,
)
from lendlake.sources.scratch import materialize

_RECORD_SCHEMA = StructType(
    [StructField(field.path, field.data_type) for field in CREDIT_FIELDS]
)
_SPLIT_SCHEMA = "struct<modified_at: timestamp, path: string, start: bigint>"
_LINES_PER_BATCH = 10_000
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_lines(
    spark: SparkSession, paths: Sequence[str], with_ids: bool = False
) -> DataFrame:
    """Read the given files or folders as ``feed_file`` and ``line_text``, including blank and malformed lines.

    ``with_ids`` adds a sequential ``line_id`` across files in arrival order. This requires materializing the
    data, and is only needed by jobs in which a later line overrides an earlier one.
    """
    files = reduce(DataFrame.unionByName, (list_files(spark, path) for path in paths))
    lines = _read_with_spark(spark, paths, with_ids)
    hidden_files = files.filter(F.left("file_name", F.lit(1)).isin(*HIDDEN_PREFIXES))
    if not hidden_files.isEmpty():
        lines = lines.unionByName(_read_hidden_files(hidden_files))
    if not with_ids:
        return lines.drop("split")
    # Generated IDs are consecutive within each file split, so only the splits need sorting, not their lines.
    lines = materialize(lines.withColumn("serial", F.monotonically_increasing_id()))
    splits = lines.groupBy("split").agg(
        F.count("*").alias("lines"), F.min("serial").alias("first")
    )
    splits = with_window_measures(
        splits, [], ["split"], before=sum_before(F.col("lines"))
    )
    line_id = F.col("before") + F.col("serial") - F.col("first") + 1
    return lookup_join(lines, splits, ["split"]).select(
        line_id.alias("line_id"), "feed_file", "line_text"
    )


def read_page(spark: SparkSession, files: pa.Table) -> DataFrame:
    """Read lines like ``read_lines``, but from an existing file listing."""
    is_hidden = np.array(
        [name.startswith(HIDDEN_PREFIXES) for name in files["file_name"].to_pylist()]
    )
    dfs = (
        [_read_hidden_files(spark.createDataFrame(files.filter(is_hidden)))]
        if is_hidden.any()
        else []
    )
    if not is_hidden.all():
        dfs.insert(
            0,
            _read_with_spark(
                spark, files["path"].filter(~is_hidden).to_pylist(), in_order=False
            ),
        )
    return reduce(DataFrame.unionByName, dfs).drop("split")


def _read_with_spark(
    spark: SparkSession, paths: Sequence[str], in_order: bool
) -> DataFrame:
    df = build_small_files_session(spark).read.text(
        list(map(literal, paths)), lineSep="\n", recursiveFileLookup=True
    )
    meta = F.col("_metadata")
    split = (
        F.struct(meta.file_modification_time, meta.file_path, meta.file_block_start)
        .cast(_SPLIT_SCHEMA)
        .alias("split")
    )
    columns = [
        source_file_name().alias("feed_file"),
        F.col("value").alias("line_text"),
        split,
    ]
    if in_order:
        return df.select(*columns)
    # Plain files are splittable, but a gzip file is read as a single block.
    lines = df.select(
        *columns, meta.file_size.alias("file_size"), meta.file_name.alias("file_name")
    )
    unsplittable_bytes = F.when(
        F.col("file_name").endswith(".gz"), F.col("file_size")
    ).otherwise(0)
    return repartition_large_files(lines, unsplittable_bytes).drop(
        "file_size", "file_name"
    )


def _read_hidden_files(files: DataFrame) -> DataFrame:
    """Read lines from the listed hidden files, which Spark's reader skips because of their name prefix."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_index, path in enumerate(batch["split"].field("path").to_pylist()):
                with pa.input_stream(
                    open_file(path), "gzip" if path.endswith(".gz") else None
                ) as stream:
                    for lines in batched(io.BufferedReader(stream), _LINES_PER_BATCH):
                        texts = [
                            line.removesuffix(b"\n").decode("utf-8-sig", "replace")
                            for line in lines
                        ]
                        yield batch.take([file_index] * len(texts)).append_column(
                            "line_text", pa.array(texts)
                        )

    split = F.struct("modified_at", "path", F.lit(0)).cast(_SPLIT_SCHEMA).alias("split")
    num_tasks = files.sparkSession.sparkContext.defaultParallelism
    hidden_files = files.select(
        F.col("file_name").alias("feed_file"), split
    ).repartition(num_tasks)
    return hidden_files.mapInArrow(
        read_partition, f"feed_file string, split {_SPLIT_SCHEMA}, line_text string"
    )


def write_json_lines(
    records: DataFrame, folder: str, compression: str = "gzip"
) -> None:
    """Append credit records to a folder in the feed format: all 13 keys, explicit nulls and a nested customer."""
    feed_df = records.select(
        *[F.col(field.column).alias(field.path) for field in CREDIT_FIELDS]
    )
    writer = feed_df.write.mode("append").option("timestampNTZFormat", _TIME_FORMAT)
    writer.json(folder, compression=compression, ignoreNullFields=False)


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read trusted files, such as an export, with the declared schema. Fail on the first malformed line."""
    feed_df = spark.read.json(
        literal(folder),
        schema=_RECORD_SCHEMA,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    return feed_df.toDF(*CREDIT_COLUMNS).withColumn(
        "customer", json_null_to_sql_null(F.col("customer"))
    )
