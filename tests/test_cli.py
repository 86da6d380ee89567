"""End-to-end CLI tests using synthetic records."""

import shlex

import pytest

from lendlake.cli import JOBS, main
from lendlake.operators.monitoring import find_failure_streaks
from lendlake.plans.registry import QUERIES
from tests.builders import (
    NOW,
    make_card_json,
    make_credit_json,
    write_file,
    transactions,
)
from tests.support import get_dataset_dir, collect_sorted_rows


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_job(command: str) -> str:
        main([*shlex.split(command), "--warehouse", warehouse.root], spark)
        return capsys.readouterr().out

    return run_job


def test_every_job_has_help(capsys):
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([job, "--help"])
        assert "--warehouse" in capsys.readouterr().out


def test_queries_can_be_listed_and_saved(spark, tmp_path, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(
        [
            "query",
            "card_layer_counts",
            get_dataset_dir("sf0.001"),
            "--output",
            str(tmp_path / "counts"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 2


def test_card_pipeline_runs_from_file_ingestion_to_masked_read(
    run, warehouse, tmp_path
):
    for start_id in range(0, 100, 10):
        write_file(
            tmp_path / "stage",
            f"{start_id}.json.gz",
            [make_card_json(txn_id) for txn_id in range(start_id, start_id + 10)],
        )
    run(f"stream-raw-cards --stage {tmp_path}/stage --once")
    run("upsert-cards --now 2026-01-15T03:00:00Z")
    assert collect_sorted_rows(
        warehouse["card_transactions"].read().groupBy("loaded_at").count()
    ) == [(NOW, 100)]
    run(
        "bind-policy --table card_transactions --column card_number --policy card_number"
    )
    assert (
        run("read --table card_transactions --role GUEST").count("****MASKED****") == 20
    )
    statement = "SELECT count(*) FROM card_staging JOIN card_transactions ON raw:transaction.id::long = transaction_id"
    assert "|100 " in run(
        f"""sql --role GUEST --statement "{statement} WHERE card_number LIKE '%MASKED%'" """
    )
    run("anonymize-cards --skip-hashed")
    assert ".parquet" in run("superseded-files --table card_transactions")


def test_credit_pipeline_runs_from_feed_to_portfolio_monitor(run, warehouse, tmp_path):
    lines = [
        make_credit_json(txid=str(txn_id), credit_product="Mortgage")
        for txn_id in range(100)
    ]
    write_file(tmp_path / "feed", "feed.json.gz", "\n".join(lines))
    run(
        f"batch-load-credit --feed {tmp_path}/feed --stage {tmp_path}/stage --batch-size 10"
    )
    assert warehouse["credit_strict"].read().select("txid").distinct().count() == 100
    assert "Mortgage" in run(f"portfolio-monitor --lines {tmp_path}/feed")


def test_logged_runs_appear_in_monitoring_reports(run, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(f"load-cards --stage {tmp_path}/stage --log-as LOAD")
    (tmp_path / "stage").mkdir()
    run(f"load-cards --stage {tmp_path}/stage --log-as LOAD")
    outages_df = find_failure_streaks(warehouse["task_runs"].read()).filter(
        "recovered_at > last_failed_at"
    )
    assert collect_sorted_rows(outages_df, "task_name", "failed_runs") == [("LOAD", 1)]


def test_encryption_keys_are_read_from_files(spark, run, warehouse, tmp_path):
    warehouse["card_transactions"].append(transactions(spark, {}))
    # Dummy encryption key, for testing only.
    (tmp_path / "key").write_text("ab" * 32 + "\n")
    run(f"encrypt-cards --key {tmp_path}/key")
    assert "4000000000000002" in run(f"read-decrypted-cards --key {tmp_path}/key")
