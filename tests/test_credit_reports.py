"""Tests for portfolio and customer reports, using hand-written records."""

import math
from datetime import date, datetime

import pytest

from lendlake.operators.credit import customers, drift, validation
from tests.builders import credit_records
from tests.support import collect_sorted_rows


def test_population_drift_buckets_feed_by_baseline_deciles(spark, any_piece_size):
    baseline_df = credit_records(
        spark,
        *[{"tenor_months": tenor, "days_past_due": None} for tenor in (1, 2, 2, 3, 9)],
    )
    feed_df = credit_records(
        spark, *[{"tenor_months": tenor} for tenor in (0, 2, 10, None)]
    )
    drift_df = drift.compute_population_drift(baseline_df, feed_df)
    buckets = [
        (None, 0, 1),
        ("0", 1, 1),
        ("2", 2, 1),
        ("6", 1, 0),
        ("8", 1, 0),
        ("9", 0, 1),
    ]
    shares = [
        ((baseline_count + 0.5) / 8, (feed_count + 0.5) / 7)
        for _, baseline_count, feed_count in buckets
    ]
    expected_psi = pytest.approx(
        sum(
            (feed_share - baseline_share) * math.log(feed_share / baseline_share)
            for baseline_share, feed_share in shares
        )
    )
    assert collect_sorted_rows(
        drift_df.filter("field = 'tenor_months'").drop("field")
    ) == [(*bucket, expected_psi) for bucket in buckets]
    assert collect_sorted_rows(
        drift_df.filter("field = 'days_past_due'"), "bucket", "feed_rows"
    ) == [(None, 0), ("0", 4)]


def test_segments_use_age_in_completed_years(spark):
    demographics = [
        ("2008-01-16", -5),
        ("2008-01-15", 49_999.99),
        ("1996-01-15", 50_000),
        ("1966-01-16", 100_000),
    ]
    records_df = credit_records(
        spark,
        *[
            {"dob": dob, "annual_income": income}
            for dob, income in [*demographics, (None, None)]
        ],
    )
    assert collect_sorted_rows(
        customers.summarize_customer_segments(records_df, date(2026, 1, 15)),
        "age_band",
        "income_band",
    ) == [
        ("18-29", "low"),
        ("30-44", "middle"),
        ("45-59", "high"),
        ("unknown", "low"),
        ("unknown", "unknown"),
    ]


@pytest.mark.parametrize("queryable", [False, True])
def test_distinguishes_exact_duplicates_from_conflicting_records(spark, queryable):
    duplicate = {"txid": "copy", "loan_amount": None}
    null_ts_record = {"txid": "clash", "record_ts": None}
    null_key_record = {"txid": None}
    records_df = credit_records(
        spark,
        duplicate,
        duplicate,
        null_ts_record,
        null_ts_record | {"name": "B"},
        {"txid": "COPY"},
        null_key_record,
        null_key_record,
    )
    records_df = (
        customers.with_customer(records_df).drop("customer_json")
        if queryable
        else records_df
    )
    assert collect_sorted_rows(validation.describe_duplicate_keys(records_df)) == [
        ("clash", 2, 2, None, None),
        ("copy", 2, 1, datetime(2025, 1, 1), datetime(2025, 1, 1)),
    ]


def test_transitions_use_worst_status_per_timestamp(spark, any_piece_size):
    history = [
        (1, "On Time"),
        (2, "On Time"),
        (2, "Late"),
        (3, "late"),
        (4, "Default"),
        (5, "On Time"),
        (6, "On Time"),
    ]
    customer_records = [
        {"record_ts": datetime(2025, 1, day), "payment_status": status}
        for day, status in history
    ]
    assert collect_sorted_rows(
        customers.count_status_transitions(
            credit_records(spark, *customer_records, {"email": "sam@example.com"})
        )
    ) == [
        ("Default", "On Time", 1, 1.0),
        ("Late", "Default", 1, 1.0),
        ("On Time", "Late", 1, 0.5),
        ("On Time", "On Time", 1, 0.5),
    ]


def test_collections_queue_ranks_debtors_per_state(spark):
    debts = [
        ("c", "OR", 5),
        ("b", "OR", 2),
        ("B ", "OR", 3),
        ("a", "OR", 1),
        ("a", None, 1),
    ]
    debts += [("d", "OR", -9), ("", "OR", 9)]
    records = [
        {
            "email": email,
            "state": state,
            "loan_amount": amount,
            "payment_status": "Late",
        }
        for email, state, amount in debts
    ]
    queue_df = customers.build_collections_queue(
        credit_records(spark, *records, {}), places=2
    )
    assert collect_sorted_rows(queue_df) == [
        (None, 1, "a", 1, 1, 0),
        ("OR", 1, "b", 2, 5, 0),
        ("OR", 2, "c", 1, 5, 0),
    ]


def test_identity_resolution_links_emails_by_valid_phones_only(spark):
    contacts = [("d", "1-1"), ("c", "(11)"), ("C", "22"), ("a", "2.2")]
    contacts += [("x", "000"), ("y", "000"), (" ", "11"), ("z", None)]
    records_df = credit_records(
        spark, *[{"email": email, "phone": phone} for email, phone in contacts]
    )
    assert collect_sorted_rows(customers.resolve_customer_identity(records_df)) == [
        *[(email, "a", 3, 4) for email in "acd"],
        *[(email, email, 1, 1) for email in "xyz"],
    ]
