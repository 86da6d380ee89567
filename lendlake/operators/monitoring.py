"""Monitoring reports built from the task run history and the SQL query log."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.calendar import utc_date
from lendlake.operators.graphs import find_paths_to_roots
from lendlake.operators.ordered import with_window_measures, sum_before

# Ingestion task names and SQL statement prefixes, as they appear in the logs.
REFINE_TASK = "REFINE_TASK"
INGESTION_TASKS = ("GENERATE_TASK", "PROCESS_FILES_TASK", REFINE_TASK)
INGESTION_STATEMENTS = ("COPY INTO CC_TRANS_STAGING", "MERGE INTO CC_TRANS_ALL")
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"


def compute_run_totals(
    runs: DataFrame, tasks: Sequence[str] = INGESTION_TASKS
) -> DataFrame:
    """Compute the total execution time and run count for each of the given tasks."""
    filtered = runs.filter(F.col("task_name").isin(*tasks))
    return filtered.groupBy("task_name").agg(
        F.sum("execution_time").alias("total_exec_ms"), F.count("*").alias("runs")
    )


def get_recent_runs(
    runs: DataFrame, tasks: Sequence[str] | None = None, limit: int = 50
) -> DataFrame:
    """Return the most recent runs, optionally filtered by task, ranked from 1 in ``place``."""
    newest_first = [F.desc("scheduled_time"), F.desc("run_id")]
    filtered = runs if tasks is None else runs.filter(F.col("task_name").isin(*tasks))
    recent_runs = filtered.orderBy(*newest_first).limit(limit)
    return recent_runs.select(
        F.row_number().over(Window.orderBy(*newest_first)).alias("place"), "*"
    )


def search_statements(
    queries: DataFrame, patterns: Sequence[str] = INGESTION_STATEMENTS, limit: int = 20
) -> DataFrame:
    """Return the latest statements containing any of the given case-insensitive LIKE patterns."""
    matches = queries.filter(
        reduce(or_, [F.col("query_text").ilike(f"%{pattern}%") for pattern in patterns])
    )
    latest = matches.orderBy(F.desc("start_time"), F.desc("query_id")).limit(limit)
    return latest.select("query_text", "total_elapsed_time", "execution_status")


def summarize_daily_performance(runs: DataFrame, queries: DataFrame) -> DataFrame:
    """Aggregate run counts, failures, execution time and SQL statement metrics per task and day."""
    statement_totals = (
        queries.filter(F.col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count("*").alias("statements"),
            F.sum("total_elapsed_time").alias("statement_ms"),
        )
    )
    state = F.col("run_state")
    return (
        runs.join(statement_totals, "run_id", "left")
        .groupBy("task_name", utc_date("scheduled_time").alias("run_date"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(state == FAILED).alias("failed_runs"),
            F.count_if(state == SKIPPED).alias("skipped_runs"),
            F.sum("execution_time").alias("total_exec_ms"),
            F.max("execution_time").alias("max_exec_ms"),
            F.coalesce(F.sum("statements"), F.lit(0)).alias("statements"),
            F.sum("statement_ms").alias("statement_ms"),
        )
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Find each task's streaks of consecutive failed runs and the time of the success that ended each streak.

    Uses gaps and islands: a streak's failures and the success that ends it share the same count of prior successes.
    """
    is_failed = F.col("run_state") == FAILED
    scheduled_time = F.col("scheduled_time")
    order = ["scheduled_time", "run_id"]
    completed = runs.filter(F.col("run_state").isin(SUCCEEDED, FAILED)).select(
        "task_name", "run_state", *order
    )
    labeled = with_window_measures(
        completed,
        ["task_name"],
        order,
        runs.count(),
        successes=sum_before((~is_failed).cast("int")),
    )
    streaks = labeled.groupBy("task_name", "successes").agg(
        F.min_by("run_id", F.struct(*order)).alias("first_run_id"),
        F.count_if(is_failed).alias("failed_runs"),
        F.min(scheduled_time).alias("first_failed_at"),
        F.max(F.when(is_failed, scheduled_time)).alias("last_failed_at"),
        F.max(F.when(~is_failed, scheduled_time)).alias("recovered_at"),
    )
    return streaks.filter(F.col("failed_runs") > 0).select(
        "first_run_id",
        "task_name",
        "failed_runs",
        "first_failed_at",
        "last_failed_at",
        "recovered_at",
    )


def summarize_run_chains(runs: DataFrame) -> DataFrame:
    """Compute the size, depth and execution time of each root run's chain of dependent and retried runs."""
    nodes = runs.select(
        F.col("run_id").alias("node"),
        F.col("parent_run_id").alias("parent"),
        F.coalesce("execution_time", F.lit(0)).alias("weight"),
        "task_name",
        (F.col("run_state") == FAILED).alias("failed"),
    )
    run_paths = find_paths_to_roots(nodes).join(nodes, "node")
    return run_paths.groupBy(F.col("root").alias("root_run_id")).agg(
        F.max(F.when(F.col("depth") == 0, F.col("task_name"))).alias("root_task"),
        F.count("*").alias("runs"),
        F.count_if("failed").alias("failed_runs"),
        F.max("depth").cast("int").alias("max_depth"),
        F.sum("weight").alias("total_exec_ms"),
        F.max("path_weight").alias("critical_path_ms"),
    )
