"""Tests for batch and streaming card file ingestion. All corrupt files used here are synthetic."""

import gzip
import io
import json
from datetime import timedelta
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.jobs import card_ingest, card_maintenance, exports
from lendlake.operators.cards import changes, raw
from lendlake.schemas import PAYLOAD_COLUMNS
from lendlake.sources import card_stage, json_arrays
from lendlake.sources.archive import restore_card_files
from lendlake.sources.dataset import TABLES
from lendlake.sources.landing import list_files
from lendlake.sources.warehouse import Warehouse
from lendlake.streaming import card_files
from lendlake.streaming.runner import await_next_cycle
from tests import builders
from tests.builders import NOW, START, make_card_json, at_minute, write_file
from tests.support import collect_sorted_rows, stopping_at, collect_sorted_values

DUPLICATE_KEY_JSON = '{"memo":[{"a":1,"a":2}]}'
NON_ARRAY_FILES = {
    "blank.json.gz": "",
    "cut.json.gz": '[{"element":1},{"ele',
    "object.json.gz": make_card_json(),
    "two.json": "[1][2]",
    "comma.json": "[1,]",
    "nan.json": "[NaN]",
    "unzippable.json.gz": gzip.compress(b"[1, 2, 3]")[:-9],
    "latin1.json": b'["\xe9"]',
    "zero bytes.json.gz": b"",
    "deep and cut.json": "[" * 100_001 + "]" * 100_000,
}


@pytest.fixture
def stage(tmp_path):
    (tmp_path / "stage").mkdir()
    return tmp_path / "stage"


def test_loads_elements_verbatim_and_quarantines_invalid_input(warehouse, stage):
    elements = [
        '{ "a" : 1.50, "A": "], {\\"" }',
        DUPLICATE_KEY_JSON,
        '"beat"',
        "null",
        "[1, [2]]",
        "1" * 60,
    ]
    write_file(stage, "mixed +%20[1].json.gz", elements)
    write_file(stage, "none.json", " [ ]\n")
    for name, content in NON_ARRAY_FILES.items():
        write_file(stage, name, content)
    for _ in range(2):
        card_ingest.load_stage(warehouse, str(stage), NOW)
        assert collect_sorted_rows(
            warehouse["card_staging"].read(),
            "source_file",
            "file_row",
            "raw_json",
            "ingested_at",
        ) == [
            ("mixed +%20[1].json.gz", file_row, raw_json, NOW)
            for file_row, raw_json in enumerate(elements, 1)
            if file_row != 2
        ]
        assert collect_sorted_rows(
            warehouse["card_rejects"].read(),
            "reason",
            "source_file",
            "file_row",
            "raw_json",
        ) == [
            *[
                ("not_a_json_array", name, None, None)
                for name in sorted(NON_ARRAY_FILES)
            ],
            ("repeated_key", "mixed +%20[1].json.gz", 2, DUPLICATE_KEY_JSON),
        ]


def test_load_report_and_listing_include_every_file(spark, warehouse, stage):
    write_file(stage, "done", [make_card_json()], at_minute(0.51))
    card_ingest.load_stage(warehouse, str(stage))
    for name, content in {
        "bad": "{}",
        "empty": [],
        "partial": ["1", DUPLICATE_KEY_JSON, "2"],
    }.items():
        write_file(stage, name, content)
    assert collect_sorted_rows(
        raw.build_load_report(
            list_files(spark, str(stage)), warehouse["card_staging"].read()
        )
    ) == [
        ("bad", "BAD_FILE", 0, 0, 0),
        ("done", "SKIPPED", 0, 0, 0),
        ("empty", "LOADED", 0, 0, 0),
        ("partial", "PARTIAL", 3, 2, 1),
    ]
    listing_df = card_ingest.stage_listing(warehouse, str(stage))
    assert collect_sorted_rows(
        listing_df.filter("already_loaded"), "file_name", "last_modified"
    ) == [("done", at_minute(0.5))]
    assert listing_df.count() == 4


def test_row_ids_follow_file_arrival_order_within_a_load(warehouse, stage):
    write_file(stage, "z", [make_card_json(1), make_card_json(2)], at_minute(1))
    write_file(stage, "a", [make_card_json(1)], at_minute(2))
    card_ingest.load_stage(warehouse, str(stage))
    assert [
        name
        for _, name in collect_sorted_rows(
            warehouse["card_staging"].read(), "row_id", "source_file"
        )
    ] == ["z", "z", "a"]


def test_pipeline_processes_each_file_exactly_once_across_restarts(warehouse, stage):
    write_file(
        stage,
        "1.gz",
        [
            make_card_json(1, 10.5),
            make_card_json(2, 20),
            make_card_json(3, None, approved=False),
        ],
    )
    with stopping_at(warehouse["card_transactions"]):
        card_ingest.files_to_approvals(warehouse, str(stage))
    assert collect_sorted_rows(
        card_ingest.files_to_approvals(warehouse, str(stage))
    ) == [(False, 1, None), (True, 2, 15.5)]
    write_file(stage, "2.gz", ['"beat"'])
    for _ in range(2):
        summary_df = card_ingest.files_to_approvals(warehouse, str(stage))
        assert collect_sorted_rows(summary_df) == [
            (None, 1, None),
            (False, 1, None),
            (True, 2, 15.5),
        ]


def test_insert_only_merge_rerun_duplicates_only_null_id_rows(spark, warehouse):
    warehouse["card_transactions"].append(builders.transactions(spark, {}))
    records = [
        make_card_json(1, 99),
        make_card_json(2, 5),
        make_card_json(2, 6),
        make_card_json(None, 7),
    ]
    warehouse["card_staging"].append(
        builders.make_staging_df(spark, *[("new", 0, record) for record in records])
    )
    card_ingest.insert_missing(warehouse)
    card_ingest.insert_missing(warehouse)
    rows = collect_sorted_rows(
        warehouse["card_transactions"].read(), "transaction_id", "amount"
    )
    assert rows == [(None, 7), (None, 7), (1, 10), (2, 5), (2, 6)]


@pytest.mark.parametrize("limit, expected", [(None, [101, 101]), (1, [101]), (0, [])])
def test_append_shifted_respects_offset_and_limit(spark, warehouse, limit, expected):
    warehouse["card_staging"].append(
        builders.make_staging_df(
            spark, *[("f", 0, make_card_json(txn_id)) for txn_id in (1, None, 1)]
        )
    )
    card_ingest.append_shifted(warehouse, offset=100, limit=limit)
    assert (
        collect_sorted_values(warehouse["card_transactions"].read(), "transaction_id")
        == expected
    )


def test_export_round_trip_preserves_payload(spark, warehouse, stage):
    edge_cases = [
        {
            "card_number": '00 "1"\n٣',
            "amount": -(10**37),
            "transaction_ts": START + timedelta(microseconds=1),
        },
        dict.fromkeys(PAYLOAD_COLUMNS),
    ]
    original_df = builders.transactions(spark, {}, {}, {}, *edge_cases)
    warehouse["card_transactions"].append(original_df.coalesce(1))
    exports.export_cards(warehouse, str(stage), records_per_file=2)
    files = [
        json.loads(gzip.decompress(path.read_bytes()))
        for path in sorted(stage.glob("*.gz"))
    ]
    assert [[record["element"] for record in file] for file in files] == [
        [1, 2],
        [1, 2],
        [1],
    ]
    card_ingest.load_stage(warehouse, str(stage))
    assert collect_sorted_rows(
        raw.to_typed_records(warehouse["card_staging"].read()), *PAYLOAD_COLUMNS
    ) == collect_sorted_rows(original_df, *PAYLOAD_COLUMNS)


def test_restore_rejects_existing_directory_and_path_traversal(spark, stage):
    archive_df = builders.make_df(spark, TABLES["card_files"], [("../x", START, "[]")])
    with pytest.raises(FileExistsError):
        restore_card_files(archive_df, str(stage))
    with pytest.raises(Exception, match="leads out"):
        restore_card_files(archive_df, str(stage / "new"))


def test_raw_stream_loads_each_file_name_once_regardless_of_age(warehouse, stage):
    staging_table = warehouse["card_staging"]
    for name in ("a.gz", "same text.gz"):
        write_file(stage, name, [make_card_json(), DUPLICATE_KEY_JSON])
    with stopping_at(staging_table, after_write=True):
        card_files.load_raw(warehouse, str(stage), every=None, max_files_per_batch=1)
    write_file(stage, "late.gz", [make_card_json()], START - timedelta(days=4000))
    card_files.load_raw(warehouse, str(stage), every=None, max_files_per_batch=1)
    version = staging_table.version
    card_files.load_raw(warehouse, str(stage), every=None)
    assert staging_table.version == version
    assert collect_sorted_values(staging_table.read(), "source_file") == [
        "a.gz",
        "late.gz",
        "same text.gz",
    ]
    assert collect_sorted_values(warehouse["card_rejects"].read(), "source_file") == [
        "a.gz",
        "same text.gz",
    ]


def test_running_stream_ingests_files_as_they_arrive(warehouse, stage, tmp_path):
    query = card_files.load_raw(warehouse, str(stage), every="100 milliseconds")
    try:
        for count in (1, 2):
            write_file(tmp_path, f"{count}.gz", [make_card_json()])
            (tmp_path / f"{count}.gz").rename(stage / f"{count}.gz")
            await_next_cycle(query)
            assert warehouse["card_staging"].read().count() == count
    finally:
        query.stop()


ARRIVALS = [
    (
        "z",
        1,
        [
            make_card_json(1, 11),
            make_card_json(2, 21),
            make_card_json(2, 22),
            make_card_json(None, 1),
        ],
    ),
    ("a", 2, [make_card_json(2, 23), make_card_json(3, 31), make_card_json(None, 1)]),
    ("b", 2, [make_card_json(3, 32), make_card_json(4, 41)]),
]
EXPECTED_AFTER_ARRIVALS = [
    (None, 1),
    (None, 1),
    (1, 10),
    (2, 21),
    (2, 22),
    (3, 31),
    (4, 41),
]


@pytest.mark.parametrize("one_by_one", [True, False])
def test_chained_ingest_is_independent_of_batch_boundaries(
    spark, warehouse, stage, one_by_one
):
    warehouse["card_transactions"].append(builders.transactions(spark, {}))
    for name, minute, records in ARRIVALS:
        write_file(stage, name, records, at_minute(minute))
        if one_by_one:
            card_files.chained_ingest(warehouse, str(stage), every=None)
    card_files.chained_ingest(warehouse, str(stage), every=None)
    assert (
        collect_sorted_rows(
            warehouse["card_transactions"].read(), "transaction_id", "amount"
        )
        == EXPECTED_AFTER_ARRIVALS
    )


def test_fan_out_recovers_from_failure_before_each_sink(spark, warehouse, stage):
    warehouse["card_transactions"].append(builders.transactions(spark, {}))
    for name, minute, records in ARRIVALS:
        write_file(stage, name, records, at_minute(minute))
    with stopping_at(warehouse["card_staging"]):
        card_files.fan_out(warehouse, str(stage), every=None)
    assert warehouse["card_transactions"].read().count() == 1
    for table in ("card_transactions", "shifted_transactions", "staging_counts"):
        with stopping_at(warehouse[table]):
            card_files.fan_out(warehouse, str(stage), every=None)
    card_files.fan_out(warehouse, str(stage), every=None)
    assert (
        collect_sorted_rows(
            warehouse["card_transactions"].read(), "transaction_id", "amount"
        )
        == EXPECTED_AFTER_ARRIVALS
    )
    shifted_ids = collect_sorted_values(
        warehouse["shifted_transactions"].read(), "transaction_id"
    )
    assert shifted_ids == [10**9 + txn_id for txn_id in (1, 2, 2, 2, 3, 3, 4)]
    assert collect_sorted_values(warehouse["staging_counts"].read(), "row_count") == [9]


def test_load_skips_only_marker_files_and_temporary_directories(warehouse, stage):
    for name in ("_c.json.gz", ".d.json", "_SUCCESS", ".d.json.crc"):
        write_file(stage, name, [make_card_json()])
    write_file(stage / "_temporary", "part-0", [make_card_json()])
    card_ingest.load_stage(warehouse, str(stage))
    listing_df = card_ingest.stage_listing(warehouse, str(stage))
    assert collect_sorted_rows(listing_df, "file_name", "already_loaded") == [
        (".d.json", True),
        ("_c.json.gz", True),
    ]


def test_loads_large_and_deeply_nested_elements(warehouse, stage):
    elements = [
        make_card_json(5, extra=0).replace('"extra":0', '"extra":' + "7" * 5000),
        "[" * 100_000 + "]" * 100_000,
    ]
    write_file(
        stage,
        "large.gz",
        [*elements, "[" * 100_000 + DUPLICATE_KEY_JSON + "]" * 100_000],
    )
    card_ingest.load_stage(warehouse, str(stage))
    assert collect_sorted_rows(
        warehouse["card_staging"].read(), "file_row", "raw_json"
    ) == list(enumerate(elements, 1))
    assert collect_sorted_values(
        raw.to_typed_records(warehouse["card_staging"].read()), "transaction_id"
    ) == [None, 5]
    assert collect_sorted_rows(
        warehouse["card_rejects"].read(), "file_row", "reason"
    ) == [(3, "repeated_key")]


def test_large_truncated_file_is_rejected_entirely(warehouse, stage):
    truncated_json = "[" + ",".join(
        [make_card_json()] * (card_stage.RECORDS_PER_FILE + 5)
    )
    write_file(stage, "whole.gz", truncated_json + "]")
    write_file(stage, "cut.gz", truncated_json)
    card_ingest.load_stage(warehouse, str(stage))
    history = collect_sorted_rows(
        warehouse["card_load_history"].read(), "file_name", "status", "rows_loaded"
    )
    assert history == [
        ("cut.gz", "BAD_FILE", 0),
        ("whole.gz", "LOADED", card_stage.RECORDS_PER_FILE + 5),
    ]


JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('a"\\],é😀'),
    lambda children: st.lists(children) | st.dictionaries(st.text("k]"), children),
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(JSON_VALUES),
    st.integers(1, 40),
    st.integers(0, 200),
    st.sampled_from(["", "", " ", ",", "]", "[", '"']),
)
def test_array_splitting_matches_json_loads_for_any_buffer_size(
    values, read_ahead, position, inserted_text
):
    text = json.dumps(values, indent=position % 2 or None)
    text = text[:position] + inserted_text + text[position:]
    with mock.patch.object(json_arrays, "_READ_AHEAD", read_ahead):
        try:
            expected = json.loads(text)
        except ValueError:
            with pytest.raises(ValueError):
                list(json_arrays.iter_array_elements(io.StringIO(text)))
        else:
            assert [
                json.loads(element)
                for element, _ in json_arrays.iter_array_elements(io.StringIO(text))
            ] == expected


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_files_are_ordered_by_arrival_time_with_microsecond_precision(
    spark, warehouse, stage, files_per_batch
):
    arrivals = [("z", START), ("a", START + timedelta(microseconds=1))]
    warehouse["card_arrivals"].append(
        builders.make_df(spark, "file_name string, modified_at timestamp", arrivals)
    )
    write_file(stage, "a", [make_card_json(1, 2)], at_minute(1))
    write_file(stage, "z", [make_card_json(1, 1)], at_minute(2))
    card_files.chained_ingest(
        warehouse, str(stage), every=None, max_files_per_batch=files_per_batch
    )
    assert collect_sorted_rows(
        warehouse["card_transactions"].read(), "source_file", "amount"
    ) == [("z", 1)]


@pytest.mark.parametrize(
    "stream, amount",
    [
        (card_files.load_and_refine, 3),
        (card_files.chained_ingest, 1),
        (card_files.fan_out, 1),
    ],
)
def test_multi_batch_backlog_is_merged_in_one_commit(warehouse, stage, stream, amount):
    for minute, name in enumerate("zya", 1):
        write_file(stage, name, [make_card_json(1, minute)], at_minute(minute))
    stream(warehouse, str(stage), every=None, now=NOW, max_files_per_batch=1)
    assert collect_sorted_rows(
        warehouse["card_transactions"].read(), "source_file", "amount"
    ) == [("z", amount)]
    assert (
        warehouse["card_staging"].version,
        warehouse["card_transactions"].version,
    ) == (3, 1)


def test_batch_and_streaming_loads_share_load_history_and_row_id_sequence(
    spark, warehouse, stage
):
    warehouse["card_staging"].append(
        builders.make_staging_df(
            spark, ("old", 0, make_card_json()), first_row_id=10**9 + 1
        )
    )
    for name in ("old", "a", "b"):
        write_file(stage, name, [make_card_json()])
    card_ingest.load_stage(warehouse, str(stage))
    write_file(stage, "c", [make_card_json()])
    card_files.load_raw(Warehouse(spark, warehouse.root), str(stage), every=None)
    card_ingest.load_stage(warehouse, str(stage))
    staged_rows = collect_sorted_rows(
        warehouse["card_staging"].read(), "row_id", "source_file"
    )
    assert (
        list(dict(staged_rows).values()) == ["old", "a", "b", "c"]
        and len(staged_rows) == 4
    )


def test_rejected_file_is_loaded_once_after_repair(warehouse, stage):
    for minute, content in enumerate(["[1,", "[1, 2]", "[1, 2, 3]"]):
        write_file(stage, "f", content, at_minute(minute))
        card_ingest.load_stage(warehouse, str(stage))
    assert collect_sorted_values(warehouse["card_staging"].read(), "raw_json") == [
        "1",
        "2",
    ]


def test_load_and_refine_processes_records_exactly_once_across_restarts(
    spark, warehouse, stage
):
    for name, minute, records in ARRIVALS:
        write_file(stage, name, records, at_minute(minute))
    card_ingest.load_stage(warehouse, str(stage), NOW, before=at_minute(2))
    assert set(
        collect_sorted_values(warehouse["card_staging"].read(), "source_file")
    ) == {"z"}
    for table in ("consumed_files", "card_load_history", "card_transactions"):
        with stopping_at(warehouse[table]):
            card_files.load_and_refine(warehouse, str(stage), every=None, now=NOW)
    card_files.load_and_refine(warehouse, str(stage), every=None, now=NOW)
    assert not changes.has_pending_changes(
        warehouse["card_staging"].read(), warehouse["consumed_files"].read()
    )
    card_maintenance.upsert_pending(warehouse)
    rows = collect_sorted_rows(
        warehouse["card_transactions"].read(), "transaction_id", "amount", "source_file"
    )
    assert rows == [
        (None, 1, "a"),
        (None, 1, "z"),
        (1, 11, "z"),
        (2, 23, "z"),
        (3, 32, "a"),
        (4, 41, "b"),
    ]
