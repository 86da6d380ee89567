"""Helpers for streaming into tables with exactly-once writes."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendlake.session import with_settings
from lendlake.sources.filesystem import FileSystem
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.scratch import create_scratch_folder
from lendlake.sources.table import BatchId, Table
from lendlake.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, BatchId], None]

_POLL_SECONDS = 0.02
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handler: BatchHandler,
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``handler``, resuming from the named checkpoint.

    If ``trigger_interval`` is set, return the running query. If it is None, process all available data and block
    until done. Spark can replay a batch after a restart, so ``handler`` must pass the ``BatchId`` to every write.
    """
    checkpoint = warehouse.checkpoint(name)
    fs = FileSystem(warehouse.spark, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so they are only unique when combined with the checkpoint ID.
        checkpoint_id = json.loads(fs.read_text(f"{checkpoint}/metadata"))["id"]
        handler(batch_df, BatchId(f"{name}/{checkpoint_id}", batch_id))

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger_interval)


def start_polling_stream(
    spark: SparkSession, run_cycle: Callable[[], None], trigger_interval: str | None
) -> StreamingQuery:
    """Poll a landing folder by calling ``run_cycle`` once per micro-batch, triggered as in ``run_stream``.

    Spark's file source keeps every seen file name in memory, skips some files and cannot share progress
    with batch jobs. The load therefore does its own file discovery and tracks its progress in tables.
    """
    trigger_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    writer = trigger_df.writeStream.foreachBatch(lambda batch_df, batch_id: run_cycle())
    return _start(
        writer.option("checkpointLocation", create_scratch_folder(spark, "triggers")),
        trigger_interval,
    )


@contextmanager
def draining(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Drain and stop a running polling stream on exit, propagating any query failure."""
    try:
        yield query
        await_next_cycle(query)
    finally:
        query.stop()


def await_next_cycle(query: StreamingQuery) -> None:
    """Block until a running polling stream completes a cycle that started after this call."""
    requested_at = datetime.now(UTC)
    while not (
        (progress := query.lastProgress)
        and datetime.fromisoformat(progress.timestamp) > requested_at
    ):
        if query.awaitTermination(_POLL_SECONDS):
            raise RuntimeError("the stream was stopped before it caught up")


def _start(writer: DataStreamWriter, trigger_interval: str | None) -> StreamingQuery:
    if trigger_interval:
        return writer.trigger(processingTime=trigger_interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_table_stream(
    warehouse: Warehouse,
    name: str,
    table_name: str,
    trigger_interval: str | None,
    include_snapshot: bool = True,
    session: SparkSession | None = None,
) -> DataFrame:
    """Stream the rows appended to a table since the named stream first started, plus an optional initial snapshot."""
    start_version_path = f"{warehouse.checkpoint(name)}.start"
    fs = FileSystem(warehouse.spark, start_version_path)
    if not fs.exists(warehouse.checkpoint(name)):
        if include_snapshot:
            warehouse[table_name].fold()
        fs.write_text(start_version_path, str(warehouse[table_name].version))
    stream_df = warehouse[table_name].stream(
        int(fs.read_text(start_version_path)), include_snapshot, session
    )
    # The current table size only bounds the batch size of a one-off run; a long-running stream may exceed it.
    return (
        stream_df
        if trigger_interval
        else repartition_small_table(stream_df, warehouse[table_name].read())
    )


def create_large_state_session(spark: SparkSession) -> SparkSession:
    """Create a session for streams whose state grows with the data, using RocksDB with changelog checkpointing."""
    return with_settings(spark, _ROCKSDB_STATE_CONFIG)


def is_replay(table: Table, batch_df: DataFrame, batch_id: BatchId) -> bool:
    """Return whether the batch is already committed. If so, write it to a no-op sink so Spark still saves its state."""
    if table.has(batch_id):
        batch_df.write.format("noop").mode("append").save()
    return table.has(batch_id)


def upsert_aggregates(
    warehouse: Warehouse,
    name: str,
    aggregates_df: DataFrame,
    keys: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert each micro-batch of a streaming aggregation into the named table, matching on ``keys``."""
    table = warehouse[name]

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # A batch updates few keys, so rebalance to avoid writing one small file per state partition.
        updates_df = batch_df.hint("rebalance")
        if not table.version:
            table.replace(updates_df, batch_id)
        elif not is_replay(table, batch_df, batch_id):
            # Wrap the keys in a struct for null-safe equality.
            table.overlay(lambda _: updates_df, f"struct({', '.join(keys)})", batch_id)

    return run_stream(
        warehouse, name, aggregates_df, upsert_batch, trigger_interval, mode="update"
    )
