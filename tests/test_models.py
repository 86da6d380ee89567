"""Tests for model training and scoring on synthetic data with known patterns."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lendlake.models import (
    anomalies,
    classifier,
    collections,
    decline_risk,
    default_risk,
    segments,
)
from lendlake.operators.credit.customers import with_customer
from lendlake.sources.warehouse import Warehouse
from tests.builders import credit_records, make_df, at_minute, transactions
from tests.support import collect_sorted_rows, collect_sorted_values


def test_auc_gives_half_credit_to_tied_scores(spark):
    scores_df = make_df(
        spark,
        "label boolean, score double",
        [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1)],
    )
    assert collect_sorted_rows(
        classifier.evaluate_scores(scores_df, "label", "score")
    ) == [(4, 0.875, pytest.approx(0.5), 0.5)]


def test_saved_default_risk_model_scores_new_records(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        default_risk.score(warehouse, credit_records(spark, {}))
    training_records = [
        {"employment_status": "Unemployed", "payment_status": "Late"},
        {},
    ] * 20
    warehouse["credit_lenient"].append(
        with_customer(credit_records(spark, *training_records))
    )
    default_risk.train(warehouse, date(2025, 7, 1))
    new_records_df = credit_records(
        spark,
        {"txid": "risky", "employment_status": "Unemployed"},
        {"txid": "safe"},
        {
            "txid": "safe but late",
            "payment_status": "Default",
            "days_past_due": 99,
            "last_payment_date": None,
        },
        {
            "txid": "unknown",
            "customer_json": None,
            "loan_amount": -1,
            "credit_product": "New",
        },
    )
    risk_scores = dict(
        collect_sorted_rows(
            default_risk.score(Warehouse(spark, warehouse.root), new_records_df),
            "txid",
            "risk_score",
        )
    )
    assert (
        risk_scores["safe but late"]
        == risk_scores["safe"]
        < risk_scores["unknown"]
        < risk_scores["risky"]
    )


def test_decline_model_ignores_holdout_labels_and_stores_no_card_numbers(
    spark, warehouse
):
    high_risk_card = "4000000000000119"
    low_risk_card = "4000000000000002"
    training_records = [
        {"transaction_id": txn_id, "card_number": high_risk_card, "approved": False}
        for txn_id in range(30)
    ]
    training_records += [{"transaction_id": txn_id} for txn_id in range(30, 90)]
    scores_by_run = []
    for approved in (True, False):
        holdout_fields, cards = {
            "transaction_ts": at_minute(9),
            "approved": approved,
        }, [low_risk_card, None, high_risk_card]
        holdout_records = [
            holdout_fields | {"transaction_id": txn_id, "card_number": card}
            for txn_id, card in enumerate(cards)
        ]
        warehouse["card_transactions"].replace(
            transactions(spark, *training_records, *holdout_records)
        )
        scores_df = decline_risk.train(warehouse, at_minute(9))
        scores_by_run.append(
            [
                score
                for _, score in collect_sorted_rows(
                    scores_df, "transaction_id", "decline_score"
                )
            ]
        )
    assert (
        scores_by_run[0] == pytest.approx(scores_by_run[1])
        and scores_by_run[0][0] < scores_by_run[0][1] < scores_by_run[0][2]
    )
    rescored_df = decline_risk.score(warehouse, transactions(spark, *holdout_records))
    assert collect_sorted_values(rescored_df, "decline_score") == pytest.approx(
        scores_by_run[1]
    )
    model_artifacts = [
        pq.read_table(path).to_pylist()
        for path in Path(warehouse.root, "models").rglob("*.parquet")
    ]
    assert model_artifacts and high_risk_card not in str(model_artifacts)


def test_segments_recover_synthetic_clusters(spark, warehouse):
    rng = random.Random(4)
    cluster_params = [
        (2000, 20_000, 10),
        (2000, 20_000, 90),
        (1975, 60_000, 50),
        (1950, 150_000, 10),
        (1950, 150_000, 90),
    ]
    customers = [
        {
            "email": f"{cluster_id}-{i}@example.com",
            "dob": f"{birth_year + rng.randint(-2, 2)}-01-01",
            "annual_income": income + rng.randint(0, 999),
            "monthly_transactions": frequency,
        }
        for cluster_id, (birth_year, income, frequency) in enumerate(cluster_params)
        for i in range(20)
    ]
    warehouse["credit_lenient"].append(
        with_customer(credit_records(spark, *customers, {"annual_income": 0}))
    )
    clusters_df = segments.publish_segments(warehouse, 2026)
    cluster_segment_pairs = {
        (email[0], segment)
        for email, segment in collect_sorted_rows(clusters_df, "email", "segment")
    }
    assert (
        len(cluster_segment_pairs) == 5
        and collect_sorted_values(warehouse["cluster_profiles"].read(), "customers")
        == [20] * 5
    )


def test_anomaly_scores_are_relative_to_card_and_merchant(spark):
    small_txns = [
        {"card_number": "1", "merchant_id": 1, "amount": 4 + i % 3} for i in range(200)
    ]
    large_txns = [
        {"card_number": "2", "merchant_id": 2, "amount": 20_000 + 50 * i}
        for i in range(200)
    ]
    edge_cases = [
        small_txns[0] | {"amount": 900},
        {"amount": None},
        {"card_number": None, "merchant_id": None},
    ]
    scores_df = anomalies.compute_anomaly_scores(
        transactions(spark, *small_txns, *large_txns, *edge_cases)
    )
    assert collect_sorted_rows(
        scores_df.filter("is_anomaly"), "amount", "over_fixed_limit"
    ) == [(900, False)]
    assert scores_df.filter("anomaly_score >= 0").count() == 403


def test_each_debtor_gets_eligible_action_with_highest_net_recovery(spark):
    def make_loan(email, amount, status="Late", days_past_due=10, **overrides):
        loan_fields = {
            "loan_amount": amount,
            "payment_status": status,
            "days_past_due": days_past_due,
        }
        return {"txid": email, "email": email} | loan_fields | overrides

    records_df = credit_records(
        spark,
        *[
            make_loan("cured", 9000),
            make_loan("cured", 9000, "On Time", record_ts=datetime(2025, 2, 1)),
        ],
        make_loan("tiny", 50),
        *[make_loan("reachable", 6000)] * 2,
        make_loan("no phone", 6000, phone="000"),
        make_loan("large", 90_000),
        make_loan("solvent", 100_000, "Default", 120),
        make_loan("no income", 100_000, "Default", 120, annual_income=None),
    )
    recommendations_df = collections.recommend_collection_actions(records_df)
    assert collect_sorted_rows(
        recommendations_df,
        "priority",
        "email",
        "cure_probability",
        "action",
        "expected_net_recovery",
    ) == [
        (1, "solvent", 1 / 2, "legal_action", 7000),
        (2, "large", 2 / 3, "payment_plan", 5650),
        (3, "no income", 1 / 2, "collection_agency", 5500),
        (4, "reachable", 2 / 3, "phone_call", 120),
        (5, "no phone", 2 / 3, "email_reminder", 58),
        (6, "tiny", 2 / 3, "wait", 0),
    ]
