"""Materialization and join helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.parallelism import get_size_on_disk
from lendlake.sources.scratch import materialize, materialized

_MAX_BROADCAST_BYTES = 8 * 1024 * 1024
_BROADCAST_ROWS = 500_000
_WRITE_CONF = {
    # Delete shuffle files as soon as the write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the Arrow batch size. Spark's default of 10,000 documents would be held off-heap and again in each Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Allow rows buffered for a single join key to spill to disk. By default they all stay on the heap.
    "spark.sql.sortMergeJoinExec.buffer.in.memory.threshold": "65536",
}


@contextmanager
def _low_resource_write_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce disk and memory usage during a write. They do not affect results."""
    original_conf = {key: spark.conf.get(key) for key in _WRITE_CONF}
    try:
        for key, value in _WRITE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def stored(rows: DataFrame) -> DataFrame:
    """The rows as a table below ``spark.checkpoint.dir`` that lasts as long as the application."""
    with _low_resource_write_conf(rows.sparkSession):
        return materialize(rows)


class Workspace(ExitStack):
    """Tables below ``spark.checkpoint.dir`` that last until the end of a ``with`` block."""

    def store(self, rows: DataFrame) -> DataFrame:
        with _low_resource_write_conf(rows.sparkSession):
            return self.enter_context(materialized(rows))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table is within both the size and row limits. Otherwise its joins shuffle."""
    is_small = (
        get_size_on_disk(table) <= _MAX_BROADCAST_BYTES
        and table.count() <= _BROADCAST_ROWS
    )
    return F.broadcast(table) if is_small else table


def document_key() -> Column:
    """Build the join key that links results to their documents. It is never null and is shared only by duplicate rows."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("doc")


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (null as empty) and ``extra_cols``, dropping other columns to avoid name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``document_key`` is not in ``excluded_df.doc``, preserving all columns."""
    keys_df = broadcast_if_small(stored(excluded_df.select("doc").distinct()))
    return (
        docs.select(document_key(), F.struct("*").alias("row"))
        .join(keys_df, "doc", "left_anti")
        .select("row.*")
    )
