"""Streaming jobs for credit records."""

from pyspark.sql.streaming import StreamingQuery

from lendlake.jobs.credit_ingest import LENIENT_TABLE, load_stage
from lendlake.operators.credit.customers import compute_repayment_state
from lendlake.sources.warehouse import Warehouse
from lendlake.streaming.runner import (
    read_table_stream,
    upsert_aggregates,
    create_large_state_session,
    start_polling_stream,
)


def auto_ingest(
    warehouse: Warehouse,
    stage: str,
    every: str | None = "1 minute",
    max_files_per_batch: int = 10_000,
    keep_history: bool = True,
) -> StreamingQuery:
    """Append each Parquet file that arrives in the stage to ``credit_lenient`` once, leaving the file in place.

    Files may have any schema, and unreadable ones are quarantined. Loaded-file tracking is shared with the manual
    load, and ``credit_load_history`` is kept up to date.
    """

    def poll_stage() -> None:
        load_stage(
            warehouse,
            stage,
            keep_history=keep_history,
            max_files_per_batch=max_files_per_batch,
        )

    return start_polling_stream(warehouse.spark, poll_stage, every)


def track_customers(
    warehouse: Warehouse, credit_table: str = LENIENT_TABLE, every: str | None = None
) -> StreamingQuery:
    """Maintain ``customer_state`` as records are appended to a credit table. Records may arrive out of order."""
    credit_df = read_table_stream(
        warehouse,
        "customer_state",
        credit_table,
        every,
        session=create_large_state_session(warehouse.spark),
    )
    return upsert_aggregates(
        warehouse,
        "customer_state",
        compute_repayment_state(credit_df),
        ["email"],
        every,
    )
