"""Change streams over ``card_staging``. Each has its own checkpoint, so they can run concurrently.

No watermarks are set: records can arrive weeks late or be future-dated, and none may be dropped.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.calendar import resolve_utc_now
from lendlake.jobs.card_maintenance import merge_changes
from lendlake.jobs.consumption import consumed_files, consuming
from lendlake.operators.cards import changes, quality, reports
from lendlake.operators.joins import lookup_join
from lendlake.schemas import PAYLOAD_COLUMNS
from lendlake.sources.scratch import persisted
from lendlake.sources.table import BatchId
from lendlake.sources.warehouse import Warehouse
from lendlake.streaming.runner import (
    read_table_stream,
    is_replay,
    upsert_aggregates,
    create_large_state_session,
    run_stream,
)


def read_change_stream(
    warehouse: Warehouse,
    stream_name: str,
    every: str | None,
    initial_rows: bool = True,
    session: SparkSession | None = None,
) -> DataFrame:
    """Read ``card_staging`` as a named stream of typed change records, starting with existing rows by default."""
    return changes.to_changes(
        read_table_stream(
            warehouse, stream_name, "card_staging", every, initial_rows, session
        )
    )


def append_changes(
    warehouse: Warehouse,
    every: str | None = None,
    initial_rows: bool = True,
    now: datetime | None = None,
) -> StreamingQuery:
    """Append staging inserts to ``card_transactions`` without merging, and mark their source files as consumed.

    If ``initial_rows`` is false, rows already in staging when the stream first started are skipped.
    """
    stream_name = "append_changes"
    transactions = warehouse["card_transactions"]

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with consuming(
            warehouse,
            batch_df.select("source_file").distinct(),
            batch_id,
            resolve_utc_now(now),
        ):
            inserts_df = changes.filter_inserts(changes.to_changes(batch_df))
            transactions.append(
                changes.to_transactions(inserts_df, resolve_utc_now(now)), batch_id
            )

    return run_stream(
        warehouse,
        stream_name,
        read_table_stream(warehouse, stream_name, "card_staging", every, initial_rows),
        append_batch,
        every,
    )


def refine(
    warehouse: Warehouse, every: str | None = None, now: datetime | None = None
) -> StreamingQuery:
    """Upsert new staging rows into ``card_transactions``, with the same result as applying them sequentially.

    Merged files are marked as consumed and files consumed by other writers are skipped, so the stream can alternate
    with the batch upsert and the nightly job. A micro-batch without changes leaves the table untouched.
    """
    transactions = warehouse["card_transactions"]

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Only skip files consumed by other writers: a file loaded twice arrives in two batches, and both must apply.
        consumed_by_others_df = consumed_files(warehouse).filter(
            ~F.col("consumed_by").eqNullSafe(batch_id.writer)
        )
        if transactions.has(batch_id):
            return
        with persisted(
            changes.get_pending_files(batch_df, consumed_by_others_df)
        ) as pending_files_df:
            if not pending_files_df.isEmpty():
                with consuming(
                    warehouse, pending_files_df, batch_id, resolve_utc_now(now)
                ) as claimed_files_df:
                    changes_df = changes.to_changes(
                        lookup_join(
                            batch_df, claimed_files_df, ["source_file"], "left_semi"
                        )
                    )
                    net_changes_df = changes.get_net_changes(
                        changes_df, first_file=True
                    )
                    merge_changes(
                        transactions,
                        changes.to_transactions(net_changes_df, resolve_utc_now(now)),
                        batch_id,
                    )

    return run_stream(
        warehouse,
        "refine",
        read_table_stream(warehouse, "refine", "card_staging", every),
        upsert_batch,
        every,
    )


def drop_redeliveries(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Deduplicate payloads and append them to ``first_deliveries``. Records with a null ID are always kept.

    ``dropDuplicates`` would shuffle every duplicate of a record to one task, whereas partial aggregation combines them
    before the shuffle. A payload is new when its first-seen and last-seen batch timestamps are equal.
    """
    table = warehouse["first_deliveries"]
    batch_time = F.current_timestamp()
    payloads_df = (
        read_change_stream(
            warehouse,
            "first_deliveries",
            every,
            session=create_large_state_session(warehouse.spark),
        )
        .withColumns({"seen_at": batch_time, "own_group": changes.null_id_salt()})
        .groupBy(*PAYLOAD_COLUMNS, "own_group")
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    )

    def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        if not is_replay(table, batch_df, batch_id):
            table.append(batch_df.filter("is_new").select(*PAYLOAD_COLUMNS), batch_id)

    return run_stream(
        warehouse, "first_deliveries", payloads_df, append_batch, every, mode="update"
    )


def track_hourly_approvals(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_approvals``, aggregated by transaction hour. Late-arriving records update past hours."""
    changes_df = read_change_stream(warehouse, "hourly_approvals", every)
    summary_df = reports.hourly_approvals(changes_df)
    return upsert_aggregates(
        warehouse, "hourly_approvals", summary_df, ["hour_start", "approved"], every
    )


def track_hourly_defects(
    warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_defects``: data quality metrics for incoming records, aggregated by ingestion hour."""
    changes_df = read_change_stream(warehouse, "hourly_defects", every)
    return upsert_aggregates(
        warehouse,
        "hourly_defects",
        quality.hourly_defects(changes_df),
        ["hour_start"],
        every,
    )
