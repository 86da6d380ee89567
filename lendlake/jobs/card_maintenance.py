"""Jobs that modify ``card_transactions``. Each writes only the changed rows or the directories containing them."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calendar import resolve_utc_now
from lendlake.jobs.consumption import consumed_files, consuming, next_batch_marker
from lendlake.operators.cards.changes import (
    KEY,
    to_transactions,
    get_net_changes,
    get_pending_files,
)
from lendlake.operators.cards.quality import (
    find_duplicate_ids,
    build_row_count_snapshot,
)
from lendlake.operators.cards.raw import to_typed_records
from lendlake.operators.joins import flag_matches, lookup_join, semi_join
from lendlake.operators.merge import get_upserted_rows, upsert
from lendlake.operators.privacy import (
    RETENTION_YEARS,
    hash_cards,
    is_expired,
    needs_hashing,
)
from lendlake.operators.ranking import desc_with_tiebreakers, deduplicate_by_key
from lendlake.schemas import TRANSACTION_MONTH
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.scratch import materialized
from lendlake.sources.table import BatchId, Table
from lendlake.sources.warehouse import Warehouse


def merge_changes(
    transactions: Table, changes_df: DataFrame, batch_id: BatchId | None = None
) -> None:
    """Upsert net changes, one per id, into the table. Existing transactions keep their ``source_file``.

    The table is scanned once, and only updated and inserted rows are written, as an overlay.
    """
    with materialized(changes_df) as net_changes_df:
        transactions.overlay(
            lambda df: get_upserted_rows(df, net_changes_df, KEY, keep=["source_file"]),
            KEY,
            batch_id,
            needed=lambda df: lookup_join(
                df, net_changes_df.select(KEY), [KEY], "left_semi"
            ),
        )


def upsert_pending(
    warehouse: Warehouse, now: datetime | None = None, one_at_a_time: bool = False
) -> None:
    """Upsert any unconsumed staging rows into ``card_transactions``, applying the latest change for each id.

    A new id gets the ``source_file`` of its last change, or of its first change if ``one_at_a_time`` is set.
    """
    with _pending_changes(warehouse, resolve_utc_now(now), one_at_a_time) as (
        changes_df,
        batch_id,
    ):
        if changes_df is not None:
            merge_changes(warehouse["card_transactions"], changes_df, batch_id)


def apply_retention(
    warehouse: Warehouse, now: datetime | None = None, years: int = RETENTION_YEARS
) -> None:
    """Delete transactions older than ``years`` years. In a table partitioned by month, few partitions are rewritten."""
    expired = is_expired(resolve_utc_now(now), years)
    transactions = warehouse["card_transactions"]
    transactions.rewrite(lambda df: df.filter(expired), lambda df: df.filter(~expired))
    transactions.purge()


def anonymize_cards(warehouse: Warehouse, skip_hashed: bool = False) -> None:
    """Replace every stored card number with its hash. With ``skip_hashed``, skip values that are already hashed."""
    transactions = warehouse["card_transactions"]
    transactions.rewrite(
        lambda df: df.filter(needs_hashing(skip_hashed)),
        lambda df: hash_cards(df, skip_hashed),
    )
    transactions.purge()


def deduplicate(warehouse: Warehouse) -> None:
    """Keep only the most recently loaded row for each transaction id."""
    warehouse["card_transactions"].rewrite(
        lambda df: semi_join(df, find_duplicate_ids(df), KEY),
        lambda df: deduplicate_by_key(
            df, KEY, desc_with_tiebreakers("loaded_at", df.columns)
        ),
    )


def nightly_maintenance(
    warehouse: Warehouse, now: datetime | None = None, years: int = RETENTION_YEARS
) -> None:
    """Upsert, apply retention and hash plaintext card numbers in one commit, then record the table's row count.

    This also compacts the overlays from the day's merges and partitions the rewritten data by month.
    """
    now = resolve_utc_now(now)
    transactions = warehouse["card_transactions"]
    expired = is_expired(now, years)
    needs_rewrite = F.col("changed") | expired | needs_hashing(skip_hashed=True)
    with (
        _pending_changes(warehouse, now) as (changes_df, batch_id),
        materialized(
            transactions.read().limit(0) if changes_df is None else changes_df
        ) as net_changes_df,
    ):
        transactions.rewrite(
            lambda df: flag_matches(df, net_changes_df, KEY, "changed").filter(
                needs_rewrite
            ),
            lambda df: hash_cards(
                upsert(df, net_changes_df, KEY, keep=["source_file"]).filter(~expired),
                skip_hashed=True,
            ),
            batch_id,
            TRANSACTION_MONTH,
        )
    transactions.purge()
    snapshot_batch_id = BatchId("nightly_maintenance", int(now.timestamp()))
    warehouse["dq_metrics"].append(
        build_row_count_snapshot(transactions.read(), now), snapshot_batch_id
    )


@contextmanager
def _pending_changes(
    warehouse: Warehouse, now: datetime, first_file: bool = False
) -> Iterator[tuple[DataFrame | None, BatchId]]:
    """Yield the pending net changes (or None) and a batch id. Committing with that id marks their files as consumed."""
    staging_df = warehouse["card_staging"].read()
    batch_id = next_batch_marker(warehouse)
    with consuming(
        warehouse,
        get_pending_files(staging_df, consumed_files(warehouse)),
        batch_id,
        now,
    ) as files_df:
        min_ingested_micros = files_df.agg(
            F.unix_micros(F.min("first_ingested_at"))
        ).first()[0]
        if min_ingested_micros is None:
            yield None, batch_id
        else:
            # The timestamp filter lets the scan skip already consumed data, which the join alone would have to read.
            recent_df = staging_df.filter(
                F.col("ingested_at") >= F.timestamp_micros(F.lit(min_ingested_micros))
            )
            claimed_df = repartition_small_table(
                lookup_join(recent_df, files_df, ["source_file"], "left_semi"),
                staging_df,
            )
            yield to_transactions(
                get_net_changes(to_typed_records(claimed_df), first_file), now
            ), batch_id
