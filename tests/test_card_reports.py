"""Tests for data quality checks and reports, using synthetic transactions."""

from datetime import date, timedelta

import pytest

from lendlake.jobs import card_quality
from lendlake.operators.cards import quality, reports
from tests.builders import NOW, START, at_minute, transactions
from tests.support import collect_sorted_rows, collect_sorted_values


def test_freshness_returns_max_timestamp_including_future_values(spark):
    future_ts = NOW + timedelta(days=400, microseconds=1)
    assert collect_sorted_rows(
        reports.compute_freshness(
            transactions(
                spark, {}, {"transaction_ts": None}, {"transaction_ts": future_ts}
            )
        )
    ) == [(future_ts,)]
    assert collect_sorted_rows(
        reports.compute_freshness(transactions(spark, {"transaction_ts": None}))
    ) == [(None,)]


def test_zero_and_null_amounts_are_defects_but_empty_card_is_not_missing(spark):
    null_row = {"amount": None, "transaction_id": None, "card_number": None}
    df = transactions(
        spark,
        null_row,
        null_row,
        {"amount": 0, "transaction_id": None},
        {"amount": -1},
        {"amount": 1, "card_number": ""},
    )
    assert collect_sorted_rows(quality.count_defects(df)) == [(4, 3, 2)]
    assert collect_sorted_rows(quality.count_defects(transactions(spark))) == [
        (0, None, None)
    ]


def test_outlier_threshold_is_exclusive_and_null_ids_sort_last_on_ties(spark):
    boundary_df = transactions(
        spark,
        *[{"amount": amount} for amount in (None, 10_000, 10_001, 10_001, -(10**9))],
    )
    assert collect_sorted_values(
        quality.find_amount_outliers(boundary_df), "amount"
    ) == [10_001, 10_001]
    tied_rows = [
        {"amount": 20_000, "transaction_id": txn_id} for txn_id in (None, *range(50))
    ]
    outliers_df = quality.find_amount_outliers(
        transactions(spark, *tied_rows, {"amount": 2**40, "transaction_id": 99})
    )
    assert collect_sorted_values(outliers_df, "transaction_id") == [*range(49), 99]


def test_well_formed_card_numbers_contain_only_ascii_digits(spark):
    malformed_cards = ["", "1 2", "12\n", "١٢"]
    df = transactions(
        spark,
        *[
            {"card_number": card}
            for card in [*malformed_cards, "", "0", "9" * 5000, None]
        ],
    )
    assert collect_sorted_rows(quality.find_malformed_card_numbers(df)) == [
        (card, 2 if card == "" else 1) for card in malformed_cards
    ]


def test_duplicate_null_ids_form_one_group_and_sort_last_on_ties(spark):
    df = transactions(
        spark,
        *[{"transaction_id": txn_id} for txn_id in (None, None, 9, 9, 5, 5, 5, 1)],
    )
    assert [tuple(row) for row in quality.get_top_duplicate_ids(df).collect()] == [
        (5, 3),
        (9, 2),
        (None, 2),
    ]


def test_every_row_is_either_clean_or_quarantined(spark, warehouse):
    null_row = dict.fromkeys(["transaction_id", "amount", "currency", "card_number"])
    invalid_row = {
        "transaction_id": 3,
        "amount": 10_001,
        "currency": "USD ",
        "card_number": "",
    }
    df = transactions(
        spark,
        {},
        {},
        null_row,
        null_row,
        {"transaction_id": 2, "amount": 10_000},
        invalid_row,
    )
    warehouse["card_transactions"].append(df)
    card_quality.split_off_defects(warehouse)
    assert collect_sorted_values(warehouse["card_clean"].read(), "transaction_id") == [
        2
    ]
    assert collect_sorted_rows(
        warehouse["card_quarantine"].read(), "transaction_id", "reasons"
    ) == [
        *[(None, "missing_id,invalid_amount,invalid_currency,missing_card")] * 2,
        *[(1, "duplicate_id")] * 2,
        (3, "outlier_amount,invalid_currency,malformed_card"),
    ]


def test_metrics_are_appended_across_runs(spark, warehouse):
    card_quality.record_metrics(warehouse, START)
    warehouse["card_transactions"].append(
        transactions(spark, {}, {"amount": 0}, {"amount": None})
    )
    card_quality.record_metrics(warehouse, NOW)
    history_df = quality.flatten_metrics(warehouse["dq_metrics"].read())
    assert history_df.count() == 8
    assert collect_sorted_rows(
        history_df.filter("metric_name = 'valid_amounts'").drop("metric_name")
    ) == [
        (date(2026, 1, 1), None, '{"total":0}', 0, None, START),
        (date(2026, 1, 15), 1, '{"invalid_amounts":2,"total":3}', 3, 2, NOW),
    ]


def test_snapshots_backfill_only_missing_hours(spark, warehouse, any_piece_size):
    load_minutes = [1, 60, 60.01, 200, 290, 9999]
    warehouse["card_transactions"].append(
        transactions(
            spark, *[{"loaded_at": at_minute(minute)} for minute in load_minutes]
        )
    )
    for now in (at_minute(150), at_minute(310), at_minute(310)):
        card_quality.record_hourly_snapshots(warehouse, now)
    snapshots = collect_sorted_rows(
        warehouse["dq_metrics"].read(), "recorded_at", "metric_value"
    )
    assert snapshots == [
        (at_minute(60 * hour), count) for hour, count in enumerate([2, 3, 3, 4, 5], 1)
    ]


@pytest.mark.parametrize(
    "gap, defects, baseline, alert",
    [(7, 4, 0.15, False), (7, 5, 0.15, True), (8, 20, None, False)],
)
def test_alert_fires_only_above_weekly_baseline_plus_margin(
    spark, gap, defects, baseline, alert
):
    def make_daily_rows(day_offset: int, defect_count: int) -> list[dict]:
        return [
            {
                "loaded_at": START + timedelta(days=day_offset),
                "amount": int(i >= defect_count),
            }
            for i in range(20)
        ]

    alerts_df = quality.compute_daily_alerts(
        transactions(spark, *make_daily_rows(0, 3), *make_daily_rows(gap, defects))
    )
    latest_row = collect_sorted_rows(alerts_df.filter("metric_name = 'valid_amounts'"))[
        -1
    ]
    assert latest_row[2:] == (20, defects, defects / 20, baseline, alert)


def test_latency_percentiles_are_exact(spark, any_piece_size):
    lags = [-0.5, *[7] * 48, 8, *range(100, 148), 86_400.9, 86_401]
    rows = [{"transaction_ts": START - timedelta(seconds=lag)} for lag in lags]
    latency_df = reports.compute_load_latency(
        transactions(spark, *rows, {"transaction_ts": None})
    )
    assert collect_sorted_rows(latency_df) == [
        (date(2026, 1, 1), 100, 1, 1, 8, 144, 86_400)
    ]


def test_refunds_match_latest_purchase_as_of_refund_time(spark, any_piece_size):
    def make_row(txn_id, minute, txn_type="PURCHASE", **overrides):
        return {
            "transaction_id": txn_id,
            "transaction_ts": at_minute(minute),
            "transaction_type": txn_type,
        } | overrides

    df = transactions(
        spark,
        make_row(10, 0, "REFUND"),
        make_row(1, 1),
        *[make_row(11, 2, "REFUND")] * 2,
        make_row(2, 2, approved=False),
        make_row(3, 2, merchant_id=8),
        *[
            make_row(None, 5),
            make_row(5, 5, amount=None),
            make_row(5, 5, amount=70),
            make_row(6, 5, amount=1),
        ],
        *[
            make_row(12, 5, "REFUND"),
            make_row(13, 6, "REFUND"),
            make_row(14, 99_999, "REFUND"),
        ],
        *[
            make_row(7, 1, card_number=None),
            make_row(15, 6, "REFUND", card_number=None),
        ],
        make_row(16, 6, "REFUND", transaction_ts=None),
        make_row(17, 6, "REFUND", approved=None),
    )
    assert collect_sorted_rows(
        reports.match_refunds(df),
        "refund_id",
        "matched",
        "purchase_id",
        "purchase_amount",
    ) == [
        (10, False, None, None),
        *[(11, True, 1, 10)] * 2,
        *[(refund_id, True, 5, 70) for refund_id in (12, 13, 14)],
        *[(refund_id, False, None, None) for refund_id in (15, 16)],
    ]


def test_merchant_summary_uses_utc_month_boundaries(spark):
    refund_row = {"transaction_type": "REFUND", "amount": 4, "card_number": "2"}
    december_row = {
        "transaction_ts": at_minute(-1),
        "approved": None,
        "card_number": None,
    }
    assert collect_sorted_rows(
        reports.summarize_merchants_by_month(
            transactions(spark, {}, {}, refund_row, {"approved": False}, december_row)
        )
    ) == [
        (7, date(2025, 12, 1), "USD", 1, None, 0, 0, 0, 0),
        (7, date(2026, 1, 1), "USD", 4, 0.75, 2, 20, 4, 16),
    ]


def test_cards_with_same_masked_number_are_aggregated_separately(spark):
    df = transactions(
        spark, {"card_number": "4000001111110002"}, {"card_number": "4000002222220002"}
    )
    assert (
        collect_sorted_rows(
            reports.summarize_masked_spend(df), "card_number_masked", "usd_spend"
        )
        == [("400000******0002", 10)] * 2
    )


def test_detects_heavy_hitters_when_merchant_cardinality_exceeds_sketch_capacity(spark):
    merchant_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    heavy_hitters_df = reports.estimate_heavy_hitter_merchants(
        spark.range(1_000_000).selectExpr(f"{merchant_expr} AS merchant_id")
    )
    estimates = dict(
        collect_sorted_rows(heavy_hitters_df, "merchant_id", "est_transactions")
    )
    assert set(estimates) == {-1, -3} and estimates[-1] == pytest.approx(5000, abs=500)
