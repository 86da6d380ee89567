"""Tests for parsing JSON records into typed columns. All malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendlake.operators.cards import raw
from lendlake.operators.credit.customers import flatten_customers, with_customer
from lendlake.operators.records import was_cut, with_fields, with_json
from lendlake.schemas import CARD_FIELDS, PAYLOAD_COLUMNS
from tests import builders
from tests.builders import make_card_json, at_minute
from tests.support import collect_sorted_rows, collect_sorted_values

PLACEHOLDER = "<value>"


def make_staging_from_json(spark, payloads):
    return builders.make_staging_df(
        spark, *[("file", 0, payload) for payload in payloads]
    )


def collect_typed_values(spark, payloads, column):
    return [
        value
        for _, value in collect_sorted_rows(
            raw.to_typed_records(make_staging_from_json(spark, payloads)),
            "row_id",
            column,
        )
    ]


CONVERSIONS = {
    "amount": (
        make_card_json(amount=PLACEHOLDER),
        {
            "599.49": 599,
            "599.50": 600,
            "-2.50": -3,
            "0.49": 0,
            '"12.5"': 13,
            "5.995e2": 600,
            "0." + "4" + "9" * 50: 0,
            "12345678901234567890123.5": 12345678901234567890124,
            "1" + "0" * 38: None,
            "1e999999999": None,
            '"12 USD"': None,
            '" 12"': None,
            '"NaN"': None,
            "true": None,
            "[1]": None,
            "null": None,
        },
    ),
    "transaction_id": (
        make_card_json(PLACEHOLDER),
        {
            "9223372036854775807": 2**63 - 1,
            "9223372036854775808": None,
            '"7"': 7,
            "7.5": 8,
            '"TX-7"': None,
            '""': None,
        },
    ),
    "approved": (
        make_card_json(approved=PLACEHOLDER),
        {"false": False, '"true"': True, '"yes"': None, "1": None, '"NULL"': None},
    ),
    "card_number": (
        make_card_json(number=PLACEHOLDER),
        {
            "9223372036854775807": "9223372036854775807",
            "7" * 60: "7" * 60,
            "1.50": "1.50",
            '"0012 "': "0012 ",
            r'"12\n"': "12\n",
            '"null"': "null",
            '"NULL"': None,
            '""': None,
            '"{}"': "{}",
            "{}": None,
        },
    ),
    "transaction_ts": (
        make_card_json(timestamp=PLACEHOLDER),
        {
            '"2026-01-01T10:00:00.123456789Z"': datetime(
                2026, 1, 1, 10, 0, 0, 123456, UTC
            ),
            '"2026-01-01T10:00:00+05:30"': datetime(2026, 1, 1, 4, 30, tzinfo=UTC),
            '"2026-01-01T10:00-01"': datetime(2026, 1, 1, 11, tzinfo=UTC),
            '"2026-02-30T10:00:00Z"': None,
            '"2026-01-01T10:00:00"': None,
            '"2026"': None,
            "1767261600": None,
        },
    ),
}


@pytest.mark.parametrize("column", CONVERSIONS)
@pytest.mark.parametrize("padding", ["", "\n"], ids=["usual layout", "other layout"])
def test_type_conversion_is_strict(spark, column, padding):
    template, cases = CONVERSIONS[column]
    payloads = [
        padding + template.replace(f'"{PLACEHOLDER}"', json_literal)
        for json_literal in cases
    ]
    assert dict(zip(cases, collect_typed_values(spark, payloads, column))) == cases


def test_malformed_records_parse_to_null(spark):
    valid_json = make_card_json()
    malformed_payloads = [
        None,
        "",
        '"heartbeat"',
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + " x",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        valid_json + "]",
        valid_json.replace('"amount":10', '"amount":010'),
        valid_json.replace('"amount":10', '"amount":NaN'),
        valid_json.replace('"amount":10', "5:10"),
        valid_json.replace('"amount":10', '"amount":10,"amount":10'),
        valid_json.replace('"transaction"', '"Transaction"'),
        valid_json.replace('"', "'"),
    ]
    assert collect_typed_values(
        spark, [valid_json, *malformed_payloads], "transaction_id"
    ) == [1] + [None] * len(malformed_payloads)


SCALARS = st.one_of(
    st.integers(),
    st.floats(),
    st.booleans(),
    st.none(),
    st.text(),
    st.text('01.-e"\\\t,:{}[] NUL'),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(SCALARS, SCALARS, SCALARS, SCALARS), min_size=40, max_size=40)
)
def test_split_fast_path_matches_json_parser(spark, values):
    records = [
        json.loads(make_card_json(a, b, c, currency=d, approved=a))
        for a, b, c, d in values
    ]
    payloads = [json.dumps(record, ensure_ascii=False) for record in records]
    fast_path_df, fallback_df = (
        raw.to_typed_records(
            make_staging_from_json(spark, [padding + payload for payload in payloads])
        )
        for padding in ("", " ")
    )
    assert collect_sorted_rows(fast_path_df) == collect_sorted_rows(fallback_df)


def test_split_fast_path_applies_only_to_standard_layout(spark):
    payloads = [
        make_card_json(),
        json.dumps(json.loads(make_card_json())),
        make_card_json(amount=None),
        make_card_json(channel="web"),
    ]
    parsed_df = with_fields(
        make_staging_from_json(spark, payloads), "raw_json", CARD_FIELDS, CARD_FIELDS
    )
    assert collect_sorted_values(parsed_df.filter(was_cut()), "row_id") == [1, 2]


def test_variant_and_string_inputs_produce_same_typed_records(spark):
    staging_df = make_staging_from_json(
        spark,
        [make_card_json(1, 599.5), make_card_json("2", None, "12-34"), "[]", None],
    )
    variant_df = with_json(staging_df, "raw", F.col("raw_json")).drop("raw_json")
    assert collect_sorted_rows(
        raw.to_typed_records(variant_df), *PAYLOAD_COLUMNS
    ) == collect_sorted_rows(raw.to_typed_records(staging_df), *PAYLOAD_COLUMNS)


def test_amount_scale_is_configurable(spark):
    typed_df = raw.to_typed_records(
        make_staging_from_json(spark, [make_card_json(amount=599.495)]), amount_scale=2
    )
    assert collect_sorted_values(typed_df, "amount") == [Decimal("599.50")]


def test_small_transaction_filter_uses_rounded_amounts(spark):
    staging_df = make_staging_from_json(
        spark,
        [
            make_card_json(transaction_id, amount)
            for transaction_id, amount in enumerate([599.49, 599.5, -1, None, "x"])
        ],
    )
    assert collect_sorted_values(
        raw.filter_small_transactions(staging_df), "transaction_id"
    ) == [0, 2]


def test_rounding_differences_preserve_cents(spark):
    staging_df = make_staging_from_json(
        spark, [make_card_json(amount=amount) for amount in (1.5, 2.49, 3, None)]
    )
    assert collect_sorted_rows(raw.compute_rounding_differences(staging_df)) == [
        (date(2026, 1, 1), "USD", 3, 2, Decimal("6.99"), 7, Decimal("0.01"))
    ]


def test_transaction_details_preserve_raw_timestamp(spark):
    raw_timestamps = ["2026-01-01T10:00:00.123456789+05:30", "not a time"]
    staging_df = make_staging_from_json(
        spark,
        [
            make_card_json(timestamp=timestamp)
            for timestamp in [*raw_timestamps, "NULL"]
        ],
    )
    assert collect_sorted_values(
        raw.extract_transaction_details(staging_df), "tx_timestamp"
    ) == [None, *raw_timestamps]


def test_json_path_profile_recurses_into_objects_but_not_arrays(spark):
    staging_df = builders.make_staging_df(
        spark,
        ("f", 1, '{"a":{"b":{"c":{"d":1}}},"list":[{"x":1}]}'),
        ("f", 2, '{"a":{"b":{"c":{"d":2.5}}},"A":null,"a.b":{}}'),
        ("f", 3, '{"a":"1","":{}}'),
        ("f", 4, "true"),
        ("f", 5, '{"a":'),
        ("f", 6, None),
    )
    expected = [
        ("$", "boolean", 1, 4, 4),
        ("$", "object", 3, 1, 3),
        ("$", "unreadable", 2, 5, 6),
        ("$.", "object", 1, 3, 3),
        ("$.A", "null", 1, 2, 2),
        ("$.a", "object", 2, 1, 2),
        ("$.a", "string", 1, 3, 3),
        ("$.a.b", "object", 2, 1, 2),
        ("$.a.b.c", "object", 2, 1, 2),
        ("$.a.b.c.d", "number", 2, 1, 2),
        ("$.list", "array", 1, 1, 1),
    ]
    profile = collect_sorted_rows(raw.profile_json_paths(staging_df))
    assert profile == [
        (*row, at_minute(first_seen), at_minute(last_seen))
        for *row, first_seen, last_seen in expected
    ]


@pytest.mark.parametrize("queryable", [False, True])
def test_invalid_customer_fields_are_nulled_independently(spark, queryable):
    credit_df = builders.credit_records(
        spark,
        {
            "txid": "1",
            "name": 'Zoë "Z"',
            "annual_income": "1234567890123456.785",
            "email": " A@B ",
        },
        {
            "txid": "2",
            "name": "",
            "dob": "1990-02-30",
            "address": "none",
            "annual_income": "undisclosed",
        },
        {"txid": "3", "customer_json": "null"},
        {"txid": "4", "customer_json": '{"name": "cut'},
    )
    flattened_df = flatten_customers(
        with_customer(credit_df).drop("customer_json") if queryable else credit_df
    )
    assert collect_sorted_rows(
        flattened_df, "txid", "name", "dob", "postalcode", "email", "annual_income"
    ) == [
        (
            "1",
            'Zoë "Z"',
            date(1990, 6, 15),
            "00501",
            " A@B ",
            Decimal("1234567890123456.79"),
        ),
        ("2", "", None, None, "alex@example.com", None),
        ("3", None, None, None, None, None),
        ("4", None, None, None, None, None),
    ]
