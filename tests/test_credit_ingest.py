"""Tests for credit record validation and ingestion. All malformed lines are synthetic."""

import gzip
import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendlake.jobs import credit_ingest, credit_reports, database, exports, ledger
from lendlake.operators.credit import validation
from lendlake.operators.credit.customers import serialize_customer, with_customer
from lendlake.schemas import CREDIT_FIELDS
from lendlake.sources.credit_feed import read_json_lines, read_lines
from lendlake.sources.warehouse import Warehouse
from lendlake.streaming.credit import auto_ingest
from lendlake.streaming.runner import await_next_cycle, draining
from tests import builders
from tests.builders import make_credit_json, at_minute, write_file
from tests.support import collect_sorted_rows, stopping_at, collect_sorted_values

VIOLATIONS = [
    (make_credit_json(), None, None),
    (
        make_credit_json(
            without=("last_payment_date",), extra=1, tenor_months="24", days_past_due=-3
        ),
        None,
        None,
    ),
    (
        make_credit_json(
            txid="😀" * 255, common_category="", customer={"dob": "never"}
        ),
        None,
        None,
    ),
    (make_credit_json(txid="x" * 256), "txid", "too_long"),
    (make_credit_json(without=("txid",), TXID="a"), "txid", "missing_key"),
    (make_credit_json(txid={"a": 1}), "txid", "bad_value"),
    (make_credit_json(customer=None), "customer", "null_value"),
    (make_credit_json(interest_rate=999.995), "interest_rate", "bad_value"),
    (make_credit_json(loan_amount=""), "loan_amount", "bad_value"),
    (
        make_credit_json(last_payment_date="2025-02-30"),
        "last_payment_date",
        "bad_value",
    ),
    (make_credit_json(timestamp="2025-01-01"), "timestamp", "bad_value"),
    (make_credit_json()[:-1], "*", "bad_json"),
    (make_credit_json().replace('"Employed"', "Employed"), "*", "bad_json"),
    (make_credit_json().replace("Alex Example", "Alex\tExample"), "*", "bad_json"),
    (make_credit_json(customer={"a": {"b": {"c": "}"}}}), None, None),
    (make_credit_json() * 2, "*", "bad_json"),
    ("[4, 8]", "*", "bad_json"),
    ("null", "*", "bad_json"),
    (" \t\r", None, None),
    (
        make_credit_json().replace('"name"', '"name": {"a": 1, "a": 2}, "name"'),
        None,
        None,
    ),
    (
        make_credit_json().replace('"txid"', '"x": 1, "x": 2, "txid": null, "txid"'),
        None,
        None,
    ),
    (make_credit_json()[:-1] + ', "txid": null}', "txid", "null_value"),
    (
        make_credit_json().replace('"txid"', '"x": oops, "x": 2, "txid"'),
        "*",
        "bad_json",
    ),
    (make_credit_json().replace('"', "'"), "*", "bad_json"),
    (make_credit_json().replace("60000.5", "7" * 1200), None, None),
]


@pytest.fixture
def feed(tmp_path):
    """Write a two-file feed with 25 valid lines, one with a null amount, one truncated line and two blank lines."""
    lines = [make_credit_json(txid=f"{i // 2:02d}") for i in range(25)]
    write_file(
        tmp_path / "feed",
        "1.json",
        "\n".join(
            [*lines[:20], "", make_credit_json(txid="lax", loan_amount=None), ""]
        ),
    )
    write_file(
        tmp_path / "feed", "2.json.gz", "\r\n".join(['{"txid": "cu', "  ", *lines[20:]])
    )
    return str(tmp_path / "feed")


@pytest.fixture
def stage(tmp_path):
    return tmp_path / "stage"


def test_reports_field_and_type_of_each_schema_violation(spark):
    violations_df = validation.find_schema_violations(
        builders.make_feed_df(spark, *[line for line, _, _ in VIOLATIONS])
    )
    assert collect_sorted_rows(violations_df) == [
        (line_number, field, violation, violation not in ("missing_key", "null_value"))
        for line_number, (_, field, violation) in enumerate(VIOLATIONS, 1)
        if violation
    ]


def test_control_totals_reconcile_with_feed(spark):
    lines = [
        make_credit_json(),
        make_credit_json(txid=None),
        make_credit_json(txid=None, loan_amount="x"),
    ]
    feed_df = builders.make_feed_df(spark, *lines, ("b", ""))
    assert collect_sorted_rows(validation.compute_feed_control_totals(feed_df)) == [
        ("b", 1, 1, 0, 0, 0),
        ("feed.json", 3, 0, 1, 1, 1),
    ]


def test_amounts_are_rounded_without_float_precision_loss(spark):
    line = make_credit_json(loan_amount=0).replace(
        '"loan_amount": 0', '"loan_amount": 9007199254740993.005'
    )
    validated_df = validation.validate_lines(
        builders.make_feed_df(spark, line, " " + line)
    )
    assert (
        collect_sorted_values(validated_df, "loan_amount")
        == [Decimal("9007199254740993.01")] * 2
    )


def test_reports_first_error_per_file(spark):
    valid_line = make_credit_json()
    multi_error_line = make_credit_json(without=("customer",), txid=None)
    lines = [
        ("a", valid_line),
        ("b", valid_line),
        ("a", ""),
        ("a", multi_error_line),
        ("a", "{"),
        ("a", valid_line),
        ("blank", " "),
    ]
    assert collect_sorted_rows(
        validation.find_first_errors(builders.make_feed_df(spark, *lines))
    ) == [
        ("a", 4, 1, 4, "missing_key"),
        ("b", 1, 1, None, None),
        ("blank", 0, 0, None, None),
    ]


def test_line_ids_follow_file_arrival_order(spark, tmp_path, any_piece_size):
    write_file(tmp_path, "z.json.gz", "1\n\n3\n4\n", at_minute(1))
    write_file(tmp_path, "a.json", "5\n", at_minute(2))
    write_file(tmp_path, "_hidden.json.gz", "6\n7", at_minute(3))
    feed_df = read_lines(spark, [str(tmp_path)], with_ids=True)
    assert collect_sorted_rows(feed_df, "line_id", "line_text") == [
        (n, "" if n == 2 else str(n)) for n in range(1, 8)
    ]


def test_strict_insert_quarantines_invalid_lines_and_reports_duplicate_keys(
    warehouse, feed
):
    credit_ingest.insert_feed(warehouse, feed)
    loaded_df = warehouse["credit_strict"].read()
    assert (
        collect_sorted_values(
            loaded_df.selectExpr("customer:address.city::string AS city"), "city"
        )
        == ["Testville"] * 25
    )
    assert collect_sorted_rows(
        warehouse["credit_rejects"].read(), "source_file", "reason"
    ) == [
        ("1.json", "loan_amount:null_value"),
        ("2.json.gz", "*:bad_json"),
    ]
    assert collect_sorted_rows(warehouse["credit_repeated_keys"].read()) == [
        (f"{i:02d}", 2) for i in range(12)
    ]


def test_fail_fast_reports_invalid_line_and_writes_nothing(warehouse, feed):
    with pytest.raises(
        validation.FeedError, match=r"1\.json, line 22 .*record 21 .*bad_value"
    ):
        credit_ingest.insert_feed(warehouse, feed, fail_fast=True)
    assert warehouse["credit_strict"].version == 0


def test_staged_files_respect_batch_size_and_use_snappy_without_dictionary_encoding(
    warehouse, feed, stage
):
    credit_ingest.stage_feed(warehouse, feed, str(stage), batch_size=10)
    footers = [pq.read_metadata(path) for path in stage.rglob("*.parquet")]
    assert (
        max(footer.num_rows for footer in footers) == 10
        and sum(footer.num_rows for footer in footers) == 26
    )
    assert footers[0].schema.names == [field.path.upper() for field in CREDIT_FIELDS]
    columns = [footer.row_group(0).column(i) for footer in footers for i in range(13)]
    assert {(column.compression, column.has_dictionary_page) for column in columns} == {
        ("SNAPPY", False)
    }


def test_batch_load_matches_direct_insert_and_purges_staged_files(
    spark, warehouse, feed, stage, tmp_path
):
    direct_warehouse = Warehouse(spark, tmp_path / "direct")
    credit_ingest.insert_feed(direct_warehouse, feed)
    for _ in range(2):
        credit_ingest.batch_load(warehouse, feed, str(stage), batch_size=10)
        assert collect_sorted_rows(
            serialize_customer(warehouse["credit_strict"].read())
        ) == collect_sorted_rows(
            serialize_customer(direct_warehouse["credit_strict"].read())
        )
        assert warehouse["credit_rejects"].read().count() == 2 and not list(
            stage.iterdir()
        )


def test_interrupted_batch_load_keeps_staged_files_and_retry_is_idempotent(
    warehouse, feed, stage
):
    for table, after_write in [
        ("credit_rejects", False),
        ("credit_strict", False),
        ("credit_strict", True),
    ]:
        with stopping_at(warehouse[table], after_write):
            credit_ingest.batch_load(warehouse, feed, str(stage))
        assert list(stage.rglob("*.parquet"))
    credit_ingest.batch_load(warehouse, feed, str(stage))
    assert (
        warehouse["credit_strict"].read().count() == 25
        and warehouse["credit_rejects"].read().count() == 2
    )
    assert not list(stage.iterdir())


def test_batches_from_previous_run_are_loaded_once_and_reported(
    spark, warehouse, feed, stage
):
    with stopping_at(warehouse["credit_strict"], after_write=True):
        credit_ingest.batch_load(warehouse, feed, str(stage))
    leftover_paths = credit_ingest.batch_load(
        Warehouse(spark, warehouse.root), feed, str(stage)
    )
    assert (
        warehouse["credit_strict"].read().count() == 25
        and leftover_paths == [str(path) for path in stage.iterdir()] != []
    )


def test_all_loaders_use_last_value_of_duplicate_json_key(
    spark, warehouse, stage, tmp_path
):
    line = (
        make_credit_json()
        .replace('"city"', '"city": "Elsewhere", "city"')
        .replace('"txid"', '"txid": "x", "txid"')
    )
    write_file(tmp_path / "feed", "_1.json", line)
    feed_dir = str(tmp_path / "feed")
    streaming_warehouse = Warehouse(spark, tmp_path / "streamed")
    credit_ingest.insert_feed(warehouse, feed_dir)
    credit_ingest.batch_load(warehouse, feed_dir, str(stage))
    credit_ingest.stage_feed(streaming_warehouse, feed_dir, str(stage))
    auto_ingest(streaming_warehouse, str(stage), every=None)
    loaded_df = (
        warehouse["credit_strict"]
        .read()
        .union(streaming_warehouse["credit_lenient"].read())
    )
    assert collect_sorted_rows(serialize_customer(loaded_df)) == collect_sorted_rows(
        serialize_customer(builders.credit_records(spark, {}, {}, {}))
    )


def write_batch(
    output_dir, name: str, without: tuple[str, ...] = (), **overrides
) -> None:
    record = {
        key.upper(): value
        for key, value in json.loads(make_credit_json(txid=name)).items()
    }
    record = record | {"CUSTOMER": json.dumps(record["CUSTOMER"])} | overrides
    output_dir.mkdir(exist_ok=True)
    columns = {key: [value] for key, value in record.items() if key not in without}
    pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")


def test_load_stage_matches_columns_by_exact_name_across_schemas(warehouse, stage):
    write_batch(stage, "both cases", loan_amount=5)
    write_batch(stage, "doubles", LOAN_AMOUNT=2.675, TENOR_MONTHS=24.0, CUSTOMER="null")
    write_batch(
        stage, "nan", LOAN_AMOUNT=float("nan"), TENOR_MONTHS=None, CUSTOMER="{cut"
    )
    write_batch(
        stage,
        "typed",
        TIMESTAMP=datetime(2025, 1, 1),
        CUSTOMER=builders.make_customer(),
    )
    write_batch(stage, "wrong case", without=("LOAN_AMOUNT",), loan_amount=3e17)
    write_batch(stage, "too large", LOAN_AMOUNT=3e17, LAST_PAYMENT_DATE="2025-02-30")
    for _ in range(2):
        credit_ingest.load_stage(warehouse, str(stage))
    loaded_df = serialize_customer(warehouse["credit_lenient"].read())
    assert collect_sorted_rows(
        loaded_df, "txid", "loan_amount", "tenor_months", "customer_city"
    ) == [
        ("both cases", 1000, 12, "Testville"),
        ("doubles", Decimal("2.68"), 24, None),
        ("nan", None, None, None),
        ("typed", 1000, 12, "Testville"),
        ("wrong case", None, 12, "Testville"),
    ]
    assert set(collect_sorted_values(loaded_df, "record_ts")) == {datetime(2025, 1, 1)}
    assert collect_sorted_rows(
        warehouse["credit_rejects"].read(), "source_file", "reason"
    ) == [("too large.parquet", "loan_amount:bad_value,last_payment_date:bad_value")]


def test_running_stream_handles_mixed_schemas_and_quarantines_corrupt_files(
    warehouse, stage, tmp_path
):
    source_dir = tmp_path / "outbox"
    write_batch(source_dir, "doubles", LOAN_AMOUNT=2.675)
    write_batch(
        source_dir,
        "nanos",
        TIMESTAMP=pa.scalar(1_735_689_600_000_001_999, pa.timestamp("ns")),
        COMMON_CATEGORY=None,
    )
    write_batch(source_dir, "refused", LOAN_AMOUNT="much")
    write_batch(
        source_dir,
        "typed",
        LOAN_AMOUNT=Decimal("1.50"),
        LAST_PAYMENT_DATE=date(2025, 1, 1),
        CUSTOMER="{",
    )
    valid_bytes = (source_dir / "doubles.parquet").read_bytes()
    write_file(source_dir, "no footer.parquet", valid_bytes[:-20])
    write_file(
        source_dir,
        "torn page.parquet",
        valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:],
    )
    write_file(source_dir, "zero bytes.parquet", b"")
    stage.mkdir()
    with draining(
        auto_ingest(warehouse, str(stage), every="100 milliseconds")
    ) as query:
        for i, path in enumerate(sorted(source_dir.iterdir())):
            path.rename(stage / path.name)
            if i == 2:
                await_next_cycle(query)
                assert warehouse["credit_load_history"].read().count() == 3
    base_ts = datetime(2025, 1, 1)
    unreadable_stats = (False, 0, 0, None, None, 0, 0)
    assert collect_sorted_rows(
        warehouse["credit_load_history"].read().drop("path")
    ) == [
        ("doubles.parquet", True, 1, 0, Decimal("2.68"), base_ts, 1, 1),
        ("nanos.parquet", True, 1, 0, 1000, base_ts.replace(microsecond=1), 0, 1),
        ("no footer.parquet", *unreadable_stats),
        ("refused.parquet", True, 0, 1, None, None, 0, 0),
        ("torn page.parquet", *unreadable_stats),
        ("typed.parquet", True, 1, 0, Decimal("1.50"), base_ts, 1, 0),
        ("zero bytes.parquet", *unreadable_stats),
    ]
    assert collect_sorted_values(warehouse["credit_lenient"].read(), "txid") == [
        "doubles",
        "nanos",
        "typed",
    ]
    assert collect_sorted_values(warehouse["credit_rejects"].read(), "reason") == [
        "*:unreadable_file"
    ] * 3 + ["loan_amount:bad_value"]


def test_backlog_is_loaded_in_multiple_commits(warehouse, stage, monkeypatch):
    monkeypatch.setattr(ledger, "FILES_PER_COMMIT", 2)
    write_batch(stage, "a")
    write_batch(stage, "b", without=("LOAN_AMOUNT",), loan_amount=5)
    write_batch(stage, "c", LOAN_AMOUNT=None)
    credit_ingest.load_stage(warehouse, str(stage))
    table = warehouse["credit_lenient"]
    assert collect_sorted_rows(table.read(), "txid", "loan_amount") == [
        ("a", 1000),
        ("b", None),
        ("c", None),
    ]
    assert table.version == 2


def test_batch_load_does_not_purge_files_from_other_producers(warehouse, feed, stage):
    write_batch(stage, "foreign")
    credit_ingest.batch_load(warehouse, feed, str(stage))
    assert warehouse["credit_strict"].read().count() == 26
    assert [path.name for path in stage.iterdir()] == ["foreign.parquet"]


def test_auto_ingest_loads_each_file_exactly_once_without_purging(
    warehouse, feed, stage
):
    credit_ingest.stage_feed(warehouse, feed, str(stage), batch_size=10)
    with stopping_at(warehouse["credit_lenient"], after_write=True):
        auto_ingest(warehouse, str(stage), every=None, max_files_per_batch=2)
    pq.write_table(
        pa.table({"TXID": ["wrong case"], "tenor_months": [6]}), stage / "late.parquet"
    )
    staged_files = set(stage.rglob("*.parquet"))
    auto_ingest(warehouse, str(stage), every=None)
    loaded_df = warehouse["credit_lenient"].read()
    assert loaded_df.count() == 27 and set(stage.rglob("*.parquet")) == staged_files
    assert collect_sorted_rows(
        loaded_df.filter("loan_amount IS NULL"), "txid", "tenor_months"
    ) == [("lax", 12), ("wrong case", None)]


@pytest.mark.parametrize(
    "table",
    ["credit_records", "credit_lenient"],
    ids=["customer as text", "as variant"],
)
def test_upsert_keeps_latest_record_per_loan(spark, warehouse, table):
    existing_df = builders.credit_records(
        spark,
        *[
            {"txid": "stale"},
            {"txid": "tie"},
            {"txid": None},
            {"txid": None},
            {"txid": "untimed", "record_ts": None},
        ],
        *[{"txid": "twice", "tenor_months": tenor} for tenor in (None, 9, 8)],
    )
    warehouse[table].append(
        existing_df if table == "credit_records" else with_customer(existing_df)
    )
    feed_df = builders.make_feed_df(
        spark,
        make_credit_json(txid="stale", timestamp="2024-01-01T00:00:00", tenor_months=1),
        *[make_credit_json(txid="tie", tenor_months=tenor) for tenor in (2, 3, None)],
        *[make_credit_json(txid=txid, tenor_months=4) for txid in ("untimed", "new")],
    )
    for _ in range(2):
        credit_ingest.upsert_feed(warehouse, feed_df, table)
        assert collect_sorted_rows(warehouse[table].read(), "txid", "tenor_months") == [
            *[(None, 12), (None, 12)],
            *[("new", 4), ("stale", 12), ("tie", 3), ("twice", 8), ("untimed", 4)],
        ]


def test_export_writes_explicit_nulls_and_round_trips(spark, warehouse, tmp_path):
    edge_values = {
        "txid": ' "é"\n',
        "record_ts": datetime(1500, 1, 1, 0, 0, 0, 1),
        "loan_amount": Decimal("9" * 16 + ".99"),
    }
    records_df = builders.credit_records(spark, edge_values)
    records_df = records_df.union(
        builders.credit_records(spark, dict.fromkeys(records_df.columns))
    )
    warehouse["credit_lenient"].append(with_customer(records_df))
    exports.export_credit(warehouse, str(tmp_path / "export"))
    file_contents = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "export").glob("*.gz")
    ]
    exported_records = [
        json.loads(line, parse_float=Decimal)
        for content in file_contents
        for line in content.splitlines()
    ]
    assert dict.fromkeys(field.path for field in CREDIT_FIELDS) in exported_records
    assert [
        (r["loan_amount"], r["customer"]["name"]) for r in exported_records if r["txid"]
    ] == [(edge_values["loan_amount"], "Alex Example")]
    assert collect_sorted_rows(
        serialize_customer(read_json_lines(spark, str(tmp_path / "export")))
    ) == collect_sorted_rows(serialize_customer(records_df))


def test_rerunning_report_jobs_overwrites_outputs(spark, warehouse):
    credit_reports.publish_portfolio_monitor(
        warehouse, builders.make_feed_df(spark, make_credit_json(txid="gone"), "{", "{")
    )
    other_customer = builders.make_customer(email="sam@example.com")
    feed_df = builders.make_feed_df(
        spark,
        make_credit_json(payment_status="Default"),
        make_credit_json(payment_status="Late", days_past_due=5),
        make_credit_json(timestamp="2024-01-01T00:00:00", days_past_due=99),
        make_credit_json(
            txid="b",
            payment_status="late",
            interest_rate=9,
            days_past_due=5,
            loan_amount=2000,
            customer=other_customer,
        ),
        "{",
        "",
    )
    monitor_df = credit_reports.publish_portfolio_monitor(warehouse, feed_df)
    assert collect_sorted_rows(monitor_df) == [
        ("Auto Loan", 2, 3000, 7.5, 0, 1, 0, 1, 0.5)
    ]
    assert collect_sorted_rows(
        credit_reports.publish_repayment_kpis(warehouse, feed_df)
    ) == [
        ("alex@example.com", 1, 1000, 5, 1.0, date(2024, 12, 1), 200.0, 2),
        ("sam@example.com", 1, 2000, 5, 0.0, date(2024, 12, 1), 200.0, 1),
    ]
    assert collect_sorted_rows(warehouse["feed_landing"].read()) == collect_sorted_rows(
        feed_df
    )
    assert warehouse["feed_quarantine"].read().count() == 1


def test_create_tables_is_idempotent_and_tables_are_queryable(
    spark, warehouse, tmp_path
):
    warehouse["card_staging"].append(
        builders.make_staging_df(
            spark, ("f", 0, builders.make_card_json(5)), ("f", 0, "{")
        )
    )
    first_run, second_run = (
        collect_sorted_rows(
            database.create_tables(warehouse, str(tmp_path / "db"), "test_db")
        )
        for _ in range(2)
    )
    assert (
        first_run == second_run
        and ("staging", 3, 2) in first_run
        and len(first_run) == 6
    )
    assert collect_sorted_rows(
        spark.sql("SELECT raw:transaction.id::int AS id FROM test_db.staging")
    ) == [(None,), (5,)]


def test_create_tables_does_not_replace_existing_managed_table(
    spark, warehouse, tmp_path
):
    spark.sql("CREATE DATABASE occupied")
    spark.range(1).write.saveAsTable("occupied.credit_strict")
    with pytest.raises(ValueError, match="not an external table"):
        database.create_tables(warehouse, str(tmp_path / "db"), "occupied")
    assert spark.table("occupied.credit_strict").count() == 1
