"""Tests for analytical table maintenance jobs and reports on staged changes."""

from datetime import UTC, datetime, timedelta
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendlake.jobs import card_maintenance, housekeeping
from lendlake.operators.cards import changes
from lendlake.operators.merge import upsert
from lendlake.sources.dataset import TABLES
from tests import builders
from tests.builders import NOW, START, make_card_json, at_minute
from tests.support import (
    collect_sorted_rows,
    stopping_at,
    read_stored_values,
    collect_sorted_values,
)


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture
def with_changes(spark, warehouse):
    expired_row = {"transaction_id": 4, "transaction_ts": START - timedelta(days=2000)}
    existing_rows = [
        {},
        {"source_file": "copy"},
        {"transaction_id": 2},
        {"transaction_id": None},
        expired_row,
    ]
    warehouse["card_transactions"].append(builders.transactions(spark, *existing_rows))
    staging_df = builders.make_staging_df(
        spark,
        ("later", 9, make_card_json(1, None)),
        ("earlier", 5, make_card_json(1, 11)),
        ("earlier", 5, make_card_json(3, 31)),
        ("later", 9, make_card_json(3, 32)),
        ("later", 9, make_card_json(3, 33)),
        ("later", 9, make_card_json(None, 7)),
        ("later", 9, make_card_json(None, 7)),
        ("consumed", 10, make_card_json(2, 99)),
    )
    warehouse["card_staging"].append(staging_df)
    consumed_files = [("consumed", START), ("consumed", START), ("unknown", START)]
    warehouse["consumed_files"].append(
        builders.make_df(spark, TABLES["consumed_files"], consumed_files)
    )
    return warehouse


EXPECTED_AFTER_UPSERT = [
    (None, 7, "later", NOW),
    (None, 7, "later", NOW),
    (None, 10, "old", START),
    (1, None, "copy", NOW),
    (1, None, "old", NOW),
    (2, 10, "old", START),
    (3, 33, "later", NOW),
    (4, 10, "old", START),
]


def collect_transactions(warehouse):
    return collect_sorted_rows(
        warehouse["card_transactions"].read(),
        "transaction_id",
        "amount",
        "source_file",
        "loaded_at",
    )


def is_waiting(warehouse) -> bool:
    return changes.has_pending_changes(
        warehouse["card_staging"].read(), warehouse["consumed_files"].read()
    )


def test_upsert_applies_latest_pending_change_and_marks_files_consumed(with_changes):
    backlog_df = changes.summarize_backlog(
        with_changes["card_staging"].read(), with_changes["consumed_files"].read()
    )
    assert collect_sorted_rows(backlog_df) == [(True, 7, 2, at_minute(5))]
    card_maintenance.upsert_pending(with_changes, NOW)
    assert collect_transactions(
        with_changes
    ) == EXPECTED_AFTER_UPSERT and not is_waiting(with_changes)
    version = with_changes["card_transactions"].version
    card_maintenance.upsert_pending(with_changes)
    assert with_changes["card_transactions"].version == version


@pytest.mark.parametrize("table", ["card_transactions", "consumed_files"])
def test_failed_upsert_leaves_changes_pending_and_retries_without_duplicates(
    spark, with_changes, table
):
    with stopping_at(with_changes[table]):
        card_maintenance.upsert_pending(with_changes, NOW)
    assert is_waiting(with_changes)
    with_changes["card_staging"].append(
        builders.make_staging_df(
            spark, ("meanwhile", 20, make_card_json(5)), first_row_id=99
        )
    )
    card_maintenance.upsert_pending(with_changes, NOW)
    assert collect_transactions(with_changes) == [
        *EXPECTED_AFTER_UPSERT,
        (5, 10, "meanwhile", NOW),
    ] and not is_waiting(with_changes)


def test_nightly_maintenance_is_idempotent_across_failures_and_reruns(with_changes):
    for table in ("claimed_files", "card_transactions", "consumed_files", "dq_metrics"):
        with stopping_at(with_changes[table]):
            card_maintenance.nightly_maintenance(with_changes, NOW)
    for _ in range(2):
        card_maintenance.nightly_maintenance(with_changes, NOW)
        assert collect_transactions(with_changes) == EXPECTED_AFTER_UPSERT[
            :-1
        ] and not is_waiting(with_changes)
        assert set(
            collect_sorted_values(
                with_changes["card_transactions"].read(), "card_number"
            )
        ) == {hashed("4000000000000002")}
        assert collect_sorted_rows(
            with_changes["dq_metrics"].read(), "metric_name", "metric_value"
        ) == [("dq_snapshot_total", 7)]


def test_retention_keeps_cutoff_and_null_timestamps(spark, warehouse):
    leap_day = datetime(2028, 2, 29, 3, tzinfo=UTC)
    cutoff = datetime(2025, 2, 28, 3, tzinfo=UTC)
    timestamps = [
        None,
        cutoff - timedelta(microseconds=1),
        cutoff,
        leap_day + timedelta(days=9),
    ]
    warehouse["card_transactions"].append(
        builders.transactions(spark, *[{"transaction_ts": ts} for ts in timestamps])
    )
    card_maintenance.apply_retention(warehouse, leap_day, years=3)
    assert collect_sorted_values(
        warehouse["card_transactions"].read(), "transaction_ts"
    ) == [None, *timestamps[2:]]
    assert timestamps[1] not in read_stored_values(
        warehouse["card_transactions"], "transaction_ts"
    )


def test_retention_rewrites_only_partitions_with_expired_rows(spark, warehouse):
    table = warehouse["card_transactions"]
    timestamps = [
        datetime(2022, 12, 1, tzinfo=UTC),
        datetime(2023, 1, 1, tzinfo=UTC),
        datetime(2023, 1, 31, 23, tzinfo=UTC),
    ]
    table.append(
        builders.transactions(
            spark, *[{"transaction_ts": ts} for ts in [None, *timestamps, START]]
        )
    )
    housekeeping.compact(warehouse, "card_transactions")
    files_before = set(table.read().inputFiles())
    housekeeping.compact(warehouse, "card_transactions")
    card_maintenance.apply_retention(warehouse, NOW)
    files_after = set(table.read().inputFiles())
    assert collect_sorted_values(table.read(), "transaction_ts") == [
        None,
        timestamps[2],
        START,
    ]
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        4,
        3,
        2,
    )


def test_sparse_merge_writes_only_changed_rows(spark, warehouse):
    table = warehouse["card_transactions"]
    defaults_df = builders.transactions(spark, {}).drop("transaction_id")
    table.append(
        spark.range(5000, numPartitions=100)
        .toDF("transaction_id")
        .join(F.broadcast(defaults_df))
    )
    updates_df = spark.range(0, 5500, 50).toDF("transaction_id").join(defaults_df)
    updates_df = updates_df.withColumns(
        {"currency": F.lit(None).cast("string"), "source_file": F.lit("new")}
    )
    expected = collect_sorted_rows(
        upsert(table.read(), updates_df, "transaction_id", keep=["source_file"])
    )
    card_maintenance.merge_changes(table, updates_df)
    assert (
        collect_sorted_rows(table.read()) == expected
        and len(read_stored_values(table, "transaction_id")) == 5000 + 110
    )
    manifests = Path(table.path.removeprefix("file:")).rglob("_manifest.json")
    assert not any(".parquet" in manifest.read_text() for manifest in manifests)


@pytest.mark.parametrize("skip_hashed", [False, True])
def test_anonymize_hashes_values_without_normalization(spark, warehouse, skip_hashed):
    cards = [None, "", " 12é", hashed("x").upper(), hashed("x")]
    rows = [
        {"transaction_id": txn_id, "card_number": card}
        for txn_id, card in enumerate(cards)
    ]
    warehouse["card_transactions"].append(builders.transactions(spark, *rows))
    card_maintenance.anonymize_cards(warehouse, skip_hashed)
    expected = [
        None,
        *map(hashed, cards[1:-1]),
        cards[-1] if skip_hashed else hashed(cards[-1]),
    ]
    assert collect_sorted_rows(
        warehouse["card_transactions"].read(), "transaction_id", "card_number"
    ) == list(enumerate(expected))
    assert set(
        read_stored_values(warehouse["card_transactions"], "card_number")
    ) == set(expected)


def test_deduplication_keeps_one_intact_row_per_id_across_files(spark, warehouse):
    later_row = {"loaded_at": at_minute(1)}
    null_id_row = {"transaction_id": None}
    table = warehouse["card_transactions"]
    table.append(
        builders.transactions(spark, {"amount": 1}, null_id_row, {"transaction_id": 2})
    )
    table.append(
        builders.transactions(
            spark, later_row | {"amount": None}, later_row | {"amount": 3}, null_id_row
        )
    )
    card_maintenance.deduplicate(warehouse)
    assert collect_sorted_rows(table.read(), "transaction_id", "amount") == [
        (None, 10),
        (None, 10),
        (1, 3),
        (2, 10),
    ]


def test_change_history_adds_version_only_when_values_change(spark, any_piece_size):
    amount_updates = [(1, 10), (2, 10), (3, None), (4, None), (5, 10), (5, 12), (6, 12)]
    other_rows = [("x", 1, make_card_json(2)), ("x", 1, make_card_json(None))]
    staging_df = builders.make_staging_df(
        spark,
        *[
            (f"f{minute}", minute, make_card_json(1, amount))
            for minute, amount in amount_updates
        ],
        *other_rows,
    )
    history_df = changes.build_change_history(staging_df)
    assert collect_sorted_rows(
        history_df,
        "transaction_id",
        "version",
        "amount",
        "source_file",
        "valid_from",
        "valid_to",
    ) == [
        (1, 1, 10, "f1", at_minute(1), at_minute(3)),
        (1, 2, None, "f3", at_minute(3), at_minute(5)),
        (1, 3, 10, "f5", at_minute(5), at_minute(5)),
        (1, 4, 12, "f5", at_minute(5), None),
        (2, 1, 10, "x", at_minute(1), None),
    ]


def test_reconciliation_reflects_mismatches_resolved_by_upsert(with_changes):
    def collect_report():
        table_names = ("card_staging", "card_transactions", "consumed_files")
        return collect_sorted_rows(
            changes.reconcile_layers(
                *[with_changes[name].read() for name in table_names]
            )
        )

    assert collect_report() == [
        (1, 2, 2, "differs", True),
        (2, 1, 1, "differs", False),
        (3, 3, 0, "missing", True),
    ]
    card_maintenance.upsert_pending(with_changes)
    assert collect_report() == [
        (1, 2, 2, "in_sync", False),
        (2, 1, 1, "differs", False),
        (3, 3, 1, "in_sync", False),
    ]
