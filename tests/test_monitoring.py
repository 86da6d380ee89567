"""Tests for monitoring reports, using hand-written task run and query logs."""

from datetime import date

from lendlake.operators import monitoring
from lendlake.sources.dataset import TABLES
from tests.builders import make_df, at_minute
from tests.support import collect_sorted_rows, collect_sorted_values


def make_runs_df(spark, *rows):
    """Build task runs from (task, parent_id, minute, duration_ms, state) tuples, with IDs starting at 1."""
    rows_with_ids = [
        (run_id, task, parent_id, at_minute(minute), duration_ms, state)
        for run_id, (task, parent_id, minute, duration_ms, state) in enumerate(rows, 1)
    ]
    return make_df(spark, TABLES["task_runs"], rows_with_ids)


def make_statements_df(spark, *rows):
    """Build a query log from (text, run_id, duration_ms) tuples, with IDs starting at 1 and a shared timestamp."""
    rows_with_ids = [
        (query_id, text, "DATA_ENG", run_id, at_minute(0), duration_ms, "SUCCESS")
        for query_id, (text, run_id, duration_ms) in enumerate(rows, 1)
    ]
    return make_df(spark, TABLES["query_log"], rows_with_ids)


def test_run_totals_cover_only_ingestion_tasks_and_count_null_duration_runs(spark):
    durations = [
        ("REFINE_TASK", 5),
        ("REFINE_TASK", 7),
        ("REFINE_TASK", None),
        ("GENERATE_TASK", None),
        ("refine_task", 1),
    ]
    totals_df = monitoring.compute_run_totals(
        make_runs_df(
            spark,
            *[(task, None, 0, duration_ms, "FAILED") for task, duration_ms in durations]
        )
    )
    assert collect_sorted_rows(totals_df) == [
        ("GENERATE_TASK", None, 1),
        ("REFINE_TASK", 12, 3),
    ]


def test_failure_streaks_ignore_skipped_runs(spark, any_piece_size):
    states = [
        (1, "FAILED"),
        (2, "SKIPPED"),
        (3, "FAILED"),
        (3, "SUCCEEDED"),
        (4, "SUCCEEDED"),
        (5, "FAILED"),
    ]
    runs_df = make_runs_df(
        spark,
        *[("a", None, minute, 1, state) for minute, state in states],
        ("b", None, 6, 1, "SUCCEEDED")
    )
    assert collect_sorted_rows(monitoring.find_failure_streaks(runs_df)) == [
        (1, "a", 2, at_minute(1), at_minute(3), at_minute(3)),
        (6, "a", 1, at_minute(5), at_minute(5), None),
    ]


def test_run_chains_report_total_duration_and_critical_path(spark):
    runs_df = make_runs_df(
        spark,
        ("start", None, 0, 10, "SUCCEEDED"),
        ("slow", 1, 1, 50, "FAILED"),
        ("skipped", 1, 1, None, "SKIPPED"),
        ("deep", 3, 2, 20, "SUCCEEDED"),
        ("orphan", 99, 2, None, "FAILED"),
        ("loop", 6, 2, 1, "FAILED"),
    )
    assert collect_sorted_rows(monitoring.summarize_run_chains(runs_df)) == [
        (1, "start", 4, 1, 2, 80, 60),
        (5, "orphan", 1, 1, 0, 0, 0),
    ]


def test_daily_performance_counts_multi_statement_runs_once(spark):
    runs_df = make_runs_df(
        spark,
        ("a", None, 0, 10, "FAILED"),
        ("a", None, 1, 5, "SUCCEEDED"),
        ("a", None, -1, None, "SKIPPED"),
    )
    statements_df = make_statements_df(
        spark, ("x", 1, 3), ("x", 1, None), ("x", None, 100), ("x", 99, 100)
    )
    assert collect_sorted_rows(
        monitoring.summarize_daily_performance(runs_df, statements_df)
    ) == [
        ("a", date(2025, 12, 31), 1, 0, 1, None, None, 0, None),
        ("a", date(2026, 1, 1), 2, 1, 0, 15, 10, 2, 3),
    ]


def test_recent_runs_break_timestamp_ties_by_descending_id(spark):
    runs_df = make_runs_df(
        spark,
        *[
            (task, None, minute, 1, "FAILED")
            for task, minute in [("a", 5), ("a", 5), ("a", 1), ("A", 9)]
        ]
    )
    assert collect_sorted_rows(
        monitoring.get_recent_runs(runs_df, ["a"], limit=2), "place", "run_id"
    ) == [(1, 2), (2, 1)]


def test_statement_search_ignores_case_but_not_whitespace(spark):
    expected_matches = ["--\ncopy into cc_trans_staging", "MERGE INTO CC\nTRANS-ALL"]
    statements_df = make_statements_df(
        spark,
        *[
            (text, None, 1)
            for text in [*expected_matches, "COPY  INTO CC_TRANS_STAGING", None]
        ]
    )
    assert (
        collect_sorted_values(monitoring.search_statements(statements_df), "query_text")
        == expected_matches
    )
