"""Streams that poll the card stage for new files.

They load files in bounded pages in arrival order, and share ``card_load_history`` with the manual load, so no
file is loaded twice regardless of which runs first. Run only one load at a time per warehouse.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.calendar import resolve_utc_now
from lendlake.jobs.card_ingest import load_in_pages
from lendlake.jobs.card_maintenance import upsert_pending
from lendlake.operators.cards import changes, raw
from lendlake.operators.merge import find_new_rows
from lendlake.schemas import PAYLOAD_COLUMNS
from lendlake.sources.scratch import materialized
from lendlake.sources.table import BatchId
from lendlake.sources.warehouse import Warehouse
from lendlake.streaming.runner import start_polling_stream

# Maps a load's typed records and load timestamp to the rows to append to a target table.
Consumer = Callable[[Warehouse, DataFrame, datetime], DataFrame]

FILES_PER_BATCH = 10_000


def load_raw(
    warehouse: Warehouse,
    stage: str,
    every: str | None = "3 minutes",
    max_files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load each file that arrives in the stage into ``card_staging`` once, and its rejects into ``card_rejects``."""
    return _start_load_stream(
        warehouse, stage, lambda loaded_at: None, every, None, max_files_per_batch
    )


def load_and_refine(
    warehouse: Warehouse,
    stage: str,
    every: str | None = "3 minutes",
    now: datetime | None = None,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Run the main card pipeline: load new files into staging, then upsert pending rows loaded by any job."""

    def upsert_staged_rows(loaded_at: datetime) -> None:
        upsert_pending(warehouse, loaded_at, one_at_a_time=True)

    return _start_load_stream(
        warehouse, stage, upsert_staged_rows, every, now, max_files_per_batch
    )


def chained_ingest(
    warehouse: Warehouse,
    stage: str,
    every: str | None = "5 minutes",
    now: datetime | None = None,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Load new files into staging and, on success, insert records with new IDs into ``card_transactions``."""
    post_load = _make_consumer_step(
        warehouse, {"card_transactions": _get_unseen_transactions}
    )
    return _start_load_stream(
        warehouse, stage, post_load, every, now, max_files_per_batch
    )


def fan_out(
    warehouse: Warehouse,
    stage: str,
    every: str | None = "5 minutes",
    now: datetime | None = None,
    max_files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Like ``chained_ingest``, but also populate ``shifted_transactions`` and ``staging_counts`` from the same load."""
    consumers = {
        "card_transactions": _get_unseen_transactions,
        "shifted_transactions": _get_shifted_transactions,
        "staging_counts": _count_staging_rows,
    }
    return _start_load_stream(
        warehouse,
        stage,
        _make_consumer_step(warehouse, consumers),
        every,
        now,
        max_files_per_batch,
    )


def _start_load_stream(
    warehouse: Warehouse,
    stage: str,
    post_load: Callable[[datetime], None],
    every: str | None,
    now: datetime | None,
    page_size: int,
) -> StreamingQuery:
    """Start a polling load. ``post_load`` may join a whole table, so it runs once per backlog, after the last page.

    It also runs before loading if staging has changes this stream has not processed, such as after a restart.
    """
    staging, processed_version = warehouse["card_staging"], 0

    def poll_stage() -> None:
        nonlocal processed_version
        if staging.version != processed_version:
            post_load(resolve_utc_now(now))
        if load_times := list(
            load_in_pages(warehouse, stage, now, page_size=page_size)
        ):
            post_load(load_times[-1])
        processed_version = staging.version

    return start_polling_stream(warehouse.spark, poll_stage, every)


def _make_consumer_step(
    warehouse: Warehouse, consumers: Mapping[str, Consumer]
) -> Callable[[datetime], None]:
    """Build an idempotent step that updates target tables from staging. Each tracks its last applied staging version."""
    staging = warehouse["card_staging"]

    def update_targets(now: datetime) -> None:
        batch_id = BatchId("card_chain", staging.version)
        targets_by_version = defaultdict(list)
        for name in consumers:
            if not warehouse[name].has(batch_id):
                targets_by_version[
                    max(warehouse[name].last_batch(batch_id.writer), 0)
                ].append(name)
        for version, table_names in targets_by_version.items():
            typed_df = raw.to_typed_records(
                staging.appended_after(version, until=batch_id.batch)
            )
            with materialized(
                typed_df.select(*PAYLOAD_COLUMNS, "source_file", "row_id")
            ) as records:
                for name in table_names:
                    warehouse[name].append(
                        consumers[name](warehouse, records, now), batch_id
                    )

    return update_targets


def _get_unseen_transactions(
    warehouse: Warehouse, records: DataFrame, now: datetime
) -> DataFrame:
    new_records_df = find_new_rows(
        warehouse["card_transactions"].read(),
        changes.filter_to_earliest_file(records),
        changes.KEY,
    )
    return changes.to_transactions(new_records_df, now)


def _get_shifted_transactions(
    warehouse: Warehouse, records: DataFrame, now: datetime
) -> DataFrame:
    return changes.to_transactions(changes.offset_ids(records), now)


def _count_staging_rows(
    warehouse: Warehouse, records: DataFrame, now: datetime
) -> DataFrame:
    return (
        warehouse["card_staging"]
        .read()
        .agg(F.lit(now).alias("counted_at"), F.count("*").alias("row_count"))
    )
