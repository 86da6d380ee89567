"""Exactly-once processing of a folder's files, in bounded pages, across batch and streaming runs."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources.scratch import materialized
from lendlake.sources.table import BatchId, Table
from lendlake.sources.warehouse import Warehouse

# Larger backlogs are split across multiple commits to keep path lists bounded.
FILES_PER_COMMIT = 100_000

_ARRIVAL_ORDER_COLUMNS = ("modified_at", "file_name", "path")


def iter_pending_file_pages(
    warehouse: Warehouse,
    job_name: str,
    list_new_files: Callable[[Table], DataFrame],
    final_output_table: Table,
    page_size: int | None = None,
) -> Iterator[tuple[pa.Table, BatchId]]:
    """Yield pages of the job's unprocessed files in arrival order, each with the batch ID to use for its writes.

    ``list_new_files`` receives the job's ledger and returns the files not yet in it. Each page is recorded in the
    ledger before processing starts, and is complete once ``final_output_table`` has committed its batch ID. A page
    left incomplete by an interrupted run is replayed first, with exactly the same files, followed by new pages.
    """
    ledger = warehouse[f"{job_name}_ledger"]
    if ledger.version and not final_output_table.has(BatchId(job_name, ledger.version)):
        yield ledger.appended_after(ledger.version - 1).orderBy(
            *_ARRIVAL_ORDER_COLUMNS
        ).toArrow(), BatchId(job_name, ledger.version)
    for page in _paginate_files(list_new_files(ledger), page_size or FILES_PER_COMMIT):
        ledger.append(warehouse.spark.createDataFrame(page).coalesce(1))
        yield page, BatchId(job_name, ledger.version)


def filter_unprocessed_files(files_df: DataFrame, ledger: Table) -> DataFrame:
    """Return the files whose path is not in the ledger."""
    return (
        files_df.join(ledger.read(), "path", "left_anti")
        if ledger.version
        else files_df
    )


def _paginate_files(files_df: DataFrame, size: int) -> Iterator[pa.Table]:
    """Yield pages in arrival order. Evaluates ``files_df`` once, and again to materialize it if page one is full."""
    page = files_df.orderBy(*_ARRIVAL_ORDER_COLUMNS).limit(size).toArrow()
    if len(page) < size:
        yield from [page] if len(page) else []
        return
    with materialized(files_df) as backlog_df:
        remaining_df = backlog_df
        while len(
            page := remaining_df.orderBy(*_ARRIVAL_ORDER_COLUMNS).limit(size).toArrow()
        ):
            yield page
            last_key = F.struct(
                *(
                    F.lit(page[column][-1].as_py()).alias(column)
                    for column in _ARRIVAL_ORDER_COLUMNS
                )
            )
            remaining_df = backlog_df.filter(
                F.struct(*_ARRIVAL_ORDER_COLUMNS) > last_key
            )
