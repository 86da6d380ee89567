"""Streams over stored tables: several batches, restarts and replayed batches."""

from datetime import datetime
from pathlib import Path

import pytest

from lendlake.jobs import card_maintenance, credit_ingest, housekeeping
from lendlake.operators.cards.changes import has_pending_changes
from lendlake.operators.credit.customers import with_customer
from lendlake.sources.dataset import TABLES
from lendlake.streaming import card_changes, credit
from tests import builders
from tests.builders import NOW, START, make_card_json, at_minute
from tests.support import collect_sorted_rows, stopping_at, collect_sorted_values


@pytest.fixture
def deliver(spark, warehouse):
    """Return a function that appends one file's records to staging, ingested at the given minute."""

    def append_file(minute: int, *records: str) -> None:
        staging_df = builders.make_staging_df(
            spark,
            *[(f"file{minute}", minute, record) for record in records],
            first_row_id=100 * minute,
        )
        warehouse["card_staging"].append(staging_df)

    return append_file


def test_append_is_idempotent_on_batch_replay(warehouse, deliver):
    deliver(1, make_card_json(1), make_card_json(1), None)
    with stopping_at(warehouse["card_transactions"], after_write=True):
        card_changes.append_changes(warehouse)
    deliver(2, make_card_json(2))
    card_changes.append_changes(warehouse)
    card_changes.append_changes(warehouse)
    assert collect_sorted_values(
        warehouse["card_transactions"].read(), "transaction_id"
    ) == [None, 1, 1, 2]


def test_stream_can_skip_initial_snapshot(warehouse, deliver):
    for minute in (1, 2, 3):
        deliver(minute, make_card_json(minute))
        card_changes.append_changes(warehouse, initial_rows=False)
    assert collect_sorted_values(
        warehouse["card_transactions"].read(), "transaction_id"
    ) == [2, 3]


def test_compacted_rows_are_streamed_once_regardless_of_stream_start(
    spark, warehouse, deliver, tmp_path
):
    def compact_and_vacuum():
        housekeeping.compact(warehouse, "card_staging")
        for path in housekeeping.superseded_files(warehouse, "card_staging"):
            Path(path.removeprefix("file:")).unlink()

    builders.make_staging_df(spark, ("old", 0, make_card_json(0))).write.parquet(
        str(tmp_path / "old")
    )
    warehouse["card_staging"].adopt(str(tmp_path / "old"))
    for minute in (1, 3, 5):
        compact_and_vacuum()
        deliver(minute, make_card_json(minute))
        deliver(minute + 1, make_card_json(minute + 1))
        warehouse["card_staging"].rewrite(
            lambda df: df.filter("row_id % 200 = 100"), lambda df: df
        )
        card_changes.append_changes(warehouse)
    assert collect_sorted_values(
        warehouse["card_transactions"].read(), "transaction_id"
    ) == list(range(7))


@pytest.mark.parametrize(
    "with_stop", [True, False], ids=["replayed batches", "one batch"]
)
def test_refine_matches_applying_changes_sequentially(
    spark, warehouse, deliver, with_stop
):
    table = warehouse["card_transactions"]
    table.append(builders.transactions(spark, {}))
    deliver(1, make_card_json(1, 11), make_card_json(2, 21), make_card_json(None, 7))
    if with_stop:
        with stopping_at(table, after_write=True):
            card_changes.refine(warehouse)
    deliver(2, make_card_json(2, 22), make_card_json(2, 23), make_card_json(None, 7))
    card_changes.refine(warehouse)
    assert collect_sorted_rows(
        table.read(), "transaction_id", "amount", "source_file"
    ) == [
        (None, 7, "file1"),
        (None, 7, "file2"),
        (1, 11, "old"),
        (2, 23, "file1"),
    ]


@pytest.mark.parametrize("stream", [card_changes.refine, card_changes.append_changes])
@pytest.mark.parametrize(
    "with_stop", [False, True], ids=["finished", "stopped before the marking"]
)
def test_batch_jobs_do_not_reprocess_changes_written_by_stream(
    warehouse, deliver, stream, with_stop
):
    deliver(1, make_card_json(1), make_card_json(None))
    if with_stop:
        with stopping_at(warehouse["consumed_files"]):
            stream(warehouse)
    else:
        stream(warehouse)
        assert not has_pending_changes(
            warehouse["card_staging"].read(), warehouse["consumed_files"].read()
        )
    card_maintenance.nightly_maintenance(warehouse, NOW)
    stream(warehouse)
    assert collect_sorted_values(
        warehouse["card_transactions"].read(), "transaction_id"
    ) == [None, 1]


def test_batch_job_recovers_unmerged_micro_batch_without_duplicates(warehouse, deliver):
    deliver(1, make_card_json(None))
    with stopping_at(warehouse["card_transactions"]):
        card_changes.refine(warehouse)
    card_maintenance.upsert_pending(warehouse)
    card_changes.refine(warehouse)
    assert warehouse["card_transactions"].read().count() == 1


def test_refine_processes_both_loads_of_reloaded_file(spark, warehouse):
    for minute in (1, 2):
        warehouse["card_staging"].append(
            builders.make_staging_df(
                spark, ("f", minute, make_card_json(None)), first_row_id=minute
            )
        )
        card_changes.refine(warehouse)
    assert warehouse["card_transactions"].read().count() == 2


def test_refine_skips_merge_without_pending_changes(spark, warehouse, deliver):
    warehouse["consumed_files"].append(
        builders.make_df(spark, TABLES["consumed_files"], [("file1", START)])
    )
    deliver(1, make_card_json())
    card_changes.refine(warehouse)
    assert warehouse["card_transactions"].version == 0


def test_redeliveries_are_deduplicated_across_restarts(warehouse, deliver):
    deliver(
        1,
        make_card_json(1, 10),
        make_card_json(1, 10),
        make_card_json(2, None),
        make_card_json(None),
        make_card_json(None),
    )
    with stopping_at(warehouse["first_deliveries"], after_write=True):
        card_changes.drop_redeliveries(warehouse)
    deliver(
        2,
        " " + make_card_json("1", 10.2),
        make_card_json(1, 11),
        make_card_json(2, "NULL"),
        make_card_json(None),
    )
    with stopping_at(warehouse["first_deliveries"]):
        card_changes.drop_redeliveries(warehouse)
    card_changes.drop_redeliveries(warehouse)
    deduplicated_rows = collect_sorted_rows(
        warehouse["first_deliveries"].read(), "transaction_id", "amount"
    )
    assert deduplicated_rows == [
        (None, 10),
        (None, 10),
        (None, 10),
        (1, 10),
        (1, 11),
        (2, None),
    ]


def test_late_records_update_hourly_aggregates_exactly_once(warehouse, deliver):
    table = warehouse["hourly_approvals"]
    first_hour_ts = "2026-01-01T00:59:59.999999Z"
    second_hour_ts = "2026-01-01T06:30:00+05:30"
    deliver(
        1,
        make_card_json(1, 10, timestamp=first_hour_ts),
        make_card_json(2, None, timestamp=second_hour_ts, approved=None),
    )
    card_changes.track_hourly_approvals(warehouse)
    assert collect_sorted_rows(table.read()) == [
        (START, True, 1, 10, 10.0),
        (at_minute(60), None, 1, None, None),
    ]
    deliver(
        99_999,
        make_card_json(3, 5, timestamp=second_hour_ts, approved=None),
        make_card_json(4, timestamp=None),
    )
    with stopping_at(table, after_write=True):
        card_changes.track_hourly_approvals(warehouse)
    deliver(100_000, make_card_json(5, 15, timestamp=first_hour_ts))
    card_changes.track_hourly_approvals(warehouse)
    assert collect_sorted_rows(table.read()) == [
        (START, True, 2, 25, 12.5),
        (at_minute(60), None, 2, 5, 5.0),
    ]


def test_defects_are_aggregated_by_ingestion_hour(warehouse, deliver):
    deliver(1, make_card_json(1, 0.49, "12\n", currency="usd"))
    card_changes.track_hourly_defects(warehouse)
    deliver(59, None)
    deliver(60, make_card_json())
    card_changes.track_hourly_defects(warehouse)
    hourly_counts = collect_sorted_rows(warehouse["hourly_defects"].read())
    assert hourly_counts == [
        (START, 2, 1, 1, 1, 2, 2, 1),
        (at_minute(60), 1, 0, 0, 0, 0, 0, 0),
    ]


def test_stream_initial_snapshot_reflects_upserts(spark, warehouse):
    warehouse["credit_lenient"].append(
        with_customer(builders.credit_records(spark, {}))
    )
    credit_ingest.upsert_feed(
        warehouse,
        builders.make_feed_df(spark, builders.make_credit_json(payment_status="Late")),
    )
    credit.track_customers(warehouse)
    assert collect_sorted_rows(
        warehouse["customer_state"].read(), "records", "latest_status"
    ) == [(1, "Late")]


def test_late_credit_record_is_counted_without_overwriting_latest_state(
    spark, warehouse
):
    def append_records(*records):
        warehouse["credit_lenient"].append(
            with_customer(builders.credit_records(spark, *records))
        )

    latest_record = {"record_ts": datetime(2025, 6, 1)}
    append_records(
        latest_record | {"txid": None},
        latest_record | {"txid": "c"},
        {"record_ts": None},
        {"email": " "},
    )
    with stopping_at(warehouse["customer_state"], after_write=True):
        credit.track_customers(warehouse)
    late_arrival = {
        "email": " ALEX@example.com",
        "payment_status": "Default",
        "days_past_due": 90,
    }
    append_records(
        late_arrival,
        latest_record | {"txid": "b", "payment_status": None},
        latest_record | {"txid": "b", "payment_status": "Late"},
    )
    credit.track_customers(warehouse)
    state = collect_sorted_rows(warehouse["customer_state"].read())
    assert state == [("alex@example.com", 5, 2, 90, datetime(2025, 6, 1), "b", "Late")]
