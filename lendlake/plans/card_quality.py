"""Data quality checks and metrics for the analytical table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendlake.jobs import card_quality
from lendlake.operators.cards import quality
from lendlake.sources.dataset import AS_OF, Dataset


def card_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequently duplicated transaction ids."""
    return quality.get_top_duplicate_ids(
        Dataset(spark, data_dir).read("card_transactions")
    )


def card_defect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with an invalid amount, a missing id or a missing card number."""
    return quality.count_defects(Dataset(spark, data_dir).read("card_transactions"))


def card_malformed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-numeric card numbers and their occurrence counts."""
    return quality.find_malformed_card_numbers(
        Dataset(spark, data_dir).read("card_transactions")
    )


def card_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 largest transactions with an amount above 10,000."""
    return quality.find_amount_outliers(
        Dataset(spark, data_dir).read("card_transactions")
    )


def card_dq_metrics(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Append the four dated quality metrics to the metric history and return it."""
    warehouse = Dataset(spark, data_dir).sandbox("card_transactions")
    card_quality.record_metrics(warehouse, now)
    return quality.flatten_metrics(warehouse["dq_metrics"].read())


def card_dq_hourly_snapshots(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Backfill the missing hourly row-count snapshots and return the snapshot history."""
    warehouse = Dataset(spark, data_dir).sandbox("card_transactions")
    card_quality.record_hourly_snapshots(warehouse, now)
    history = quality.flatten_metrics(warehouse["dq_metrics"].read())
    return history.select(
        "recorded_at", "metric_date", "metric_name", "metric_value", "details"
    )


def card_dq_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the defect rates per load date, with alerts for spikes relative to the preceding week."""
    dataset = Dataset(spark, data_dir)
    return dataset.sandbox().publish(
        "dq_daily", quality.compute_daily_alerts(dataset.read("card_transactions"))
    )


def card_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the table into valid and quarantined rows, and return the quarantined rows with their failure reasons."""
    warehouse = Dataset(spark, data_dir).sandbox("card_transactions")
    card_quality.split_off_defects(warehouse)
    return warehouse["card_quarantine"].read()
