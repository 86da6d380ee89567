"""Jobs that load card files into staging, and staged records into the analytical table."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calendar import resolve_utc_now
from lendlake.jobs.ledger import iter_pending_file_pages
from lendlake.operators.cards import changes, raw
from lendlake.operators.cards.reports import summarize_approvals
from lendlake.operators.merge import find_new_rows
from lendlake.operators.ranking import get_top_per_key
from lendlake.sources.landing import list_files
from lendlake.sources.parallelism import repartition_small_table, unpack_files
from lendlake.sources.scratch import materialized, persisted
from lendlake.sources.table import BatchId, Table
from lendlake.sources.warehouse import Warehouse


def stage_listing(warehouse: Warehouse, stage: str) -> DataFrame:
    """List the files in the stage without opening them, flagging those already loaded into staging."""
    files_df = raw.flag_loaded_files(
        _list_staged_files(warehouse, stage), warehouse["card_staging"].read()
    )
    last_modified = F.timestamp_seconds(F.unix_seconds("modified_at")).alias(
        "last_modified"
    )
    return files_df.select(
        "file_name", "path", "size_bytes", last_modified, "already_loaded"
    )


def load_stage(
    warehouse: Warehouse,
    stage: str,
    now: datetime | None = None,
    before: datetime | None = None,
) -> None:
    """Append new files to ``card_staging`` and rejected records to ``card_rejects``.

    If ``before`` is set, only files modified before that time are loaded. Files are identified by name, and those
    already loaded are skipped without being opened. A file rejected as a whole is retried once it changes.
    Each file's outcome is recorded in ``card_load_history``, which is shared with the streaming jobs.
    """
    for _ in load_in_pages(warehouse, stage, now, before):
        pass


def load_in_pages(
    warehouse: Warehouse,
    stage: str,
    now: datetime | None,
    before: datetime | None = None,
    page_size: int | None = None,
) -> Iterator[datetime]:
    """Load files like ``load_stage``, in arrival order, yielding the load timestamp after each page of files."""
    staging = warehouse["card_staging"]
    history = warehouse["card_load_history"]

    def list_pending_files(_: Table) -> DataFrame:
        files_df = _list_staged_files(warehouse, stage)
        files_df = (
            files_df.filter(F.col("modified_at") < resolve_utc_now(before))
            if before
            else files_df
        )
        _backfill_load_history(staging, history)
        if history.version:
            history_df = history.read()
            is_unchanged = (history_df.size_bytes == files_df.size_bytes) & (
                history_df.modified_at == files_df.modified_at
            )
            is_processed = (history_df.file_name == files_df.file_name) & (
                (history_df.status != raw.BAD_FILE) | is_unchanged
            )
            files_df = files_df.join(history_df, is_processed, "left_anti")
        return get_top_per_key(
            files_df, ["file_name"], [F.asc("modified_at"), F.asc("path")], 1
        ).drop("place")

    for page, batch_id in iter_pending_file_pages(
        warehouse, "card_stage", list_pending_files, history, page_size
    ):
        loaded_at = resolve_utc_now(now)
        first_file_number = history.properties.get("last_file_number", 0) + 1
        numbered_files = page.append_column(
            "file_number",
            pa.array(range(first_file_number, first_file_number + len(page))),
        )
        with persisted(
            unpack_files(warehouse.spark, numbered_files, raw.checked_elements)
        ) as elements_df:
            staging.append(raw.to_staging_rows(elements_df, loaded_at), batch_id)
            warehouse["card_rejects"].append(
                raw.to_quarantine_rows(elements_df, loaded_at), batch_id
            )
            progress = {
                "last_file_number": first_file_number + len(page) - 1,
                "staging_version": staging.version,
            }
            history.append(
                raw.summarize_file_outcomes(elements_df), batch_id, **progress
            )
        yield loaded_at


def _list_staged_files(warehouse: Warehouse, stage: str) -> DataFrame:
    """List staged files, preferring ``card_arrivals`` timestamps since some stores lack exact modification times."""
    files_df = list_files(warehouse.spark, stage)
    arrivals = warehouse["card_arrivals"]
    if not arrivals.version:
        return files_df
    joined_df = files_df.join(
        arrivals.read().withColumnRenamed("modified_at", "arrived_at"),
        "file_name",
        "left",
    )
    return joined_df.withColumn(
        "modified_at", F.coalesce("arrived_at", "modified_at")
    ).drop("arrived_at")


def _backfill_load_history(staging: Table, history: Table) -> None:
    """Backfill the history with source files of adopted or externally added rows, so loads need not rescan staging."""
    synced_version = history.properties.get("staging_version", 0)
    current_version = staging.version
    if current_version == synced_version:
        return
    new_rows_df = (
        staging.appended_after(synced_version, until=current_version)
        if synced_version
        else staging.read(current_version)
    )
    max_file_number = (
        new_rows_df.agg(F.max("row_id")).first()[0] or 0
    ) // raw.ROW_IDS_PER_FILE
    last_file_number = max(
        history.properties.get("last_file_number", 0), max_file_number
    )
    files_df = new_rows_df.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("rows_loaded")
    )
    history.append(
        files_df.withColumn("status", F.lit("LOADED")),
        last_file_number=last_file_number,
        staging_version=current_version,
    )


def files_to_approvals(
    warehouse: Warehouse, stage: str, now: datetime | None = None
) -> DataFrame:
    """Load new files through staging into ``card_transactions`` and return the table's approval summary."""
    now = resolve_utc_now(now)
    staging = warehouse["card_staging"]
    transactions = warehouse["card_transactions"]
    load_stage(warehouse, stage, now)
    batch_id = BatchId("files_to_approvals", staging.version)
    processed_version = transactions.last_batch(batch_id.writer)
    new_rows_df = (
        staging.read(batch_id.batch)
        if processed_version < 0
        else staging.appended_after(processed_version, until=batch_id.batch)
    )
    transactions.append(
        changes.to_transactions(raw.to_typed_records(new_rows_df), now), batch_id
    )
    return summarize_approvals(transactions.read())


def insert_missing(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Run an insert-only merge of staged records whose id is null or not yet in ``card_transactions``."""
    transactions = warehouse["card_transactions"]
    staged_df = raw.to_typed_records(
        repartition_small_table(warehouse["card_staging"].read())
    )
    with materialized(
        changes.to_transactions(staged_df, resolve_utc_now(now))
    ) as source_df:
        transactions.append(find_new_rows(transactions.read(), source_df, changes.KEY))


def append_shifted(
    warehouse: Warehouse,
    offset: int = changes.ID_OFFSET,
    limit: int | None = None,
    now: datetime | None = None,
) -> None:
    """Append staged transactions, up to ``limit`` if set, to ``card_transactions``, adding ``offset`` to their ids."""
    staged_df = raw.to_typed_records(
        repartition_small_table(warehouse["card_staging"].read())
    )
    warehouse["card_transactions"].append(
        changes.to_transactions(
            changes.offset_ids(staged_df, offset, limit), resolve_utc_now(now)
        )
    )
