"""Tests for each named query on a generated dataset, checked against its reference SQL or documented bounds."""

import json

import numpy as np
import pandas as pd
import pytest

from lendlake.models.segments import FEATURES
from lendlake.plans.expected import prepend_view_definitions
from lendlake.plans.registry import QUERIES
from tests.support import (
    assert_matches_sql,
    get_dataset_dir,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def data_dir():
    return get_dataset_dir("sf0.01")


@pytest.fixture
def run(spark, data_dir):
    return lambda name, **options: QUERIES[name](spark, data_dir, **options)


@pytest.fixture
def sql(data_dir):
    return lambda statement: run_sql(
        prepend_view_definitions(statement), data_dir
    ).to_pandas()


def test_raw_stream_matches_python_json_parser(run, sql):
    def flag_duplicate_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else "<repeated key>"

    expected = {}
    for file_name, text in sql("SELECT file_name, file_text FROM card_files").values:
        try:
            elements = json.loads(text, object_pairs_hook=flag_duplicate_keys)
        except ValueError:
            continue
        if isinstance(elements, list):
            expected |= {
                (file_name, row_number): e
                for row_number, e in enumerate(elements, 1)
                if "<repeated key>" not in str(e)
            }
    loaded_rows = collect_sorted_rows(
        run("card_raw_stream"), "source_file", "file_row", "raw_json", "ingested_at"
    )
    assert len(loaded_rows) == len(expected)
    assert {
        (file_name, row_number): json.loads(text)
        for file_name, row_number, text, _ in loaded_rows
    } == expected
    assert all(ingested_at is not None for *_, ingested_at in loaded_rows)


def test_stage_listing_shows_every_file(run, data_dir):
    listing_df = run("card_stage_listing")
    reference_sql = """SELECT file_name, date_trunc('second', modified_at) AS last_modified,
                          file_name IN (SELECT source_file FROM card_staging) AS already_loaded FROM card_files"""
    assert_matches_sql(
        listing_df.where("size_bytes > 0").drop("size_bytes"), reference_sql, data_dir
    )


def test_card_export_round_trips_and_respects_records_per_file(run, data_dir):
    exported_df = run("card_export_json_arrays", records_per_file=1000)
    reference_sql = """SELECT 'basic-card' AS object_type, * EXCLUDE (source_file, loaded_at)
                          REPLACE (nullif(nullif(card_number, ''), 'NULL') AS card_number) FROM card_transactions"""
    assert_matches_sql(
        exported_df.drop("file_name", "element"), reference_sql, data_dir
    )
    for _, positions in (
        exported_df.select("file_name", "element")
        .toPandas()
        .groupby("file_name")
        .element
    ):
        assert (
            sorted(positions) == list(range(1, len(positions) + 1))
            and len(positions) <= 1000
        )


def test_preview_returns_twenty_rows_from_typed_view(run):
    preview_rows = set(collect_sorted_rows(run("card_preview")))
    assert len(preview_rows) == 20 and preview_rows <= set(
        collect_sorted_rows(run("card_typed_view"))
    )


def test_pii_classification_counts_non_null_and_distinct_values(run, sql):
    classification_rows = collect_sorted_rows(
        run("pii_classification"),
        "field_name",
        "sensitivity",
        "filled_rows",
        "distinct_values",
    )
    assert classification_rows == [
        (
            field,
            sensitivity,
            *sql(
                f"SELECT count({field}), count(DISTINCT {field}) FROM card_transactions"
            ).values[0],
        )
        for field, sensitivity in [
            ("card_number", "HIGH"),
            ("merchant_id", "LOW"),
            ("transaction_id", "MEDIUM"),
        ]
    ]


def test_approx_distinct_counts_are_within_five_percent(run, sql):
    exact_pdf = sql("""
        SELECT period, count(*) AS transactions, count(DISTINCT card_number) AS cards,
               count(DISTINCT merchant_id) AS merchants
        FROM (SELECT *, strftime(timezone('UTC', transaction_ts), '%Y-%m') AS m FROM card_transactions),
             unnest([m, m[:4], 'all']) p(period)
        WHERE m IS NOT NULL GROUP BY period""").set_index("period").sort_index()
    estimated_pdf = (
        run("card_distinct_cards_approx").toPandas().set_index("period").sort_index()
    )
    assert estimated_pdf.transactions.equals(exact_pdf.transactions)
    assert ((estimated_pdf - exact_pdf).abs() <= np.maximum(0.05 * exact_pdf, 2)).all(
        axis=None
    )


def test_heavy_hitter_merchants_are_found_within_error_bounds(run, sql):
    counts = sql(
        "SELECT merchant_id FROM card_transactions WHERE merchant_id IS NOT NULL"
    ).merchant_id.value_counts()
    heavy_hitters_pdf = (
        run("card_heavy_merchants_approx").toPandas().set_index("merchant_id")
    )
    total = counts.sum()
    assert (
        set(counts[counts >= 0.005 * total].index)
        <= set(heavy_hitters_pdf.index)
        <= set(counts[counts >= 0.004 * total].index)
    )
    assert (
        (heavy_hitters_pdf.est_transactions - counts[heavy_hitters_pdf.index]).abs()
        <= 0.001 * total
    ).all()
    assert set(heavy_hitters_pdf.total_transactions) == {total}


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_default_risk_ranks_holdout_records(run, data_dir):
    result_df = run("credit_default_scoring")
    reference_sql = """SELECT txid, record_ts, payment_status <> 'On Time' AS delinquent FROM credit_records
                   WHERE record_ts >= '2025-07-01' AND payment_status IN ('On Time', 'Late', 'Default')"""
    assert_matches_sql(
        result_df.where("risk_score BETWEEN 0 AND 1").drop("risk_score"),
        reference_sql,
        data_dir,
    )
    scores_pdf = result_df.toPandas()
    assert area_under_roc(scores_pdf.delinquent, scores_pdf.risk_score) >= 0.65
    assert scores_pdf.risk_score.mean() == pytest.approx(
        scores_pdf.delinquent.mean(), abs=0.06
    )


def test_decline_model_ranks_holdout_transactions(run, data_dir):
    result_df = run("card_decline_model")
    reference_sql = """SELECT transaction_id, transaction_ts, NOT approved AS declined FROM card_transactions
                   WHERE transaction_ts >= '2025-07-01 00:00:00+00' AND approved IS NOT NULL"""
    assert_matches_sql(
        result_df.where("decline_score BETWEEN 0 AND 1").drop("decline_score"),
        reference_sql,
        data_dir,
    )
    scores_pdf = result_df.toPandas()
    assert area_under_roc(scores_pdf.declined, scores_pdf.decline_score) >= 0.62
    assert scores_pdf.decline_score.mean() == pytest.approx(
        scores_pdf.declined.mean(), abs=0.03
    )


def test_clusters_explain_most_of_the_variance(run, data_dir):
    result_df = run("credit_customer_clusters")
    reference_sql = """
        SELECT email, avg(2026 - year(dob)) AS age, avg(ln(annual_income)) AS log_income,
               avg(ln(avg_transaction_amount)) AS log_ticket, avg(monthly_transactions) AS frequency
        FROM credit_people
        WHERE email IS NOT NULL AND dob IS NOT NULL AND monthly_transactions IS NOT NULL
          AND annual_income > 0 AND avg_transaction_amount > 0
        GROUP BY email"""
    assert_matches_sql(
        result_df.drop("segment"), prepend_view_definitions(reference_sql), data_dir
    )
    customers_pdf = result_df.toPandas()
    scaled_pdf = customers_pdf[list(FEATURES)] / customers_pdf[list(FEATURES)].std(
        ddof=0
    )
    within_cluster_variance = (
        (
            (scaled_pdf - scaled_pdf.groupby(customers_pdf.segment).transform("mean"))
            ** 2
        )
        .to_numpy()
        .mean()
    )
    assert (
        set(customers_pdf.segment) == set(range(5)) and within_cluster_variance <= 0.35
    )


def test_every_transaction_is_scored_and_few_are_anomalies(run, sql):
    scores_pdf = run("card_anomaly_scores").toPandas()
    assert (scores_pdf.anomaly_score >= 0).sum() == len(
        sql("SELECT 1 FROM card_transactions")
    )
    assert 0 < scores_pdf.is_anomaly.mean() < 0.02
    assert (scores_pdf.is_anomaly & ~scores_pdf.over_fixed_limit).any()


def test_collections_strategy_ranks_each_debtor_once(run):
    recommendations_pdf = (
        run("credit_collections_strategy").toPandas().sort_values("priority")
    )
    assert (
        list(recommendations_pdf.priority)
        == list(range(1, len(recommendations_pdf) + 1))
        and recommendations_pdf.email.is_unique
    )
    assert (
        recommendations_pdf.expected_net_recovery.is_monotonic_decreasing
        and recommendations_pdf.expected_net_recovery.min() >= 0
    )
    assert recommendations_pdf.action.nunique() >= 4


def test_card_encryption_round_trips_and_uses_unique_nonces(run, data_dir):
    result_df = run("card_encrypt_at_rest")
    assert_matches_sql(
        result_df.drop("card_cipher"), "SELECT * FROM card_transactions", data_dir
    )
    encrypted_rows = collect_sorted_rows(
        result_df.where("card_number IS NOT NULL OR card_cipher IS NOT NULL"),
        "card_number",
        "card_cipher",
    )
    assert all(
        len(ciphertext) == 2 * (12 + len(card_number.encode()) + 16)
        for card_number, ciphertext in encrypted_rows
    )
    assert len({ciphertext[:24] for _, ciphertext in encrypted_rows}) == len(
        encrypted_rows
    )
