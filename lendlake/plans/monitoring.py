"""Monitoring reports for scheduled tasks and their SQL statements."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators import monitoring
from lendlake.sources.dataset import Dataset


def task_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total execution time and run count of the three ingestion tasks."""
    return monitoring.compute_run_totals(Dataset(spark, data_dir).read("task_runs"))


def task_recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent runs for three scopes: all tasks, the ingestion tasks and the refine task."""
    runs = Dataset(spark, data_dir).read("task_runs")
    runs_by_scope = {
        "all": monitoring.get_recent_runs(runs),
        "ingestion": monitoring.get_recent_runs(runs, monitoring.INGESTION_TASKS),
        "refine": monitoring.get_recent_runs(runs, [monitoring.REFINE_TASK], limit=20),
    }
    labelled_dfs = [
        df.select(F.lit(scope).alias("scope"), "*")
        for scope, df in runs_by_scope.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def task_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each task's runs, failures, execution time and statements per day."""
    dataset = Dataset(spark, data_dir)
    return monitoring.summarize_daily_performance(
        dataset.read("task_runs"), dataset.read("query_log")
    )


def task_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages (streaks of consecutive failed runs) and when each task recovered."""
    return monitoring.find_failure_streaks(Dataset(spark, data_dir).read("task_runs"))


def task_chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and cost of each chain of dependent and retried runs."""
    return monitoring.summarize_run_chains(Dataset(spark, data_dir).read("task_runs"))


def query_log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest load and merge statements, with their duration and status."""
    return monitoring.search_statements(Dataset(spark, data_dir).read("query_log"))
