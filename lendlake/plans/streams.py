"""Streaming queries over stored tables. Each processes the available data once and returns its sink table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.archive import split_by_time
from lendlake.sources.dataset import AS_OF, Dataset
from lendlake.streaming import card_changes, credit


def card_append_changes(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Populate an empty analytical table from the change stream, starting with the existing staging rows."""
    warehouse = Dataset(spark, data_dir).sandbox("card_staging")
    card_changes.append_changes(warehouse, now=now)
    return warehouse["card_transactions"].read()


def card_refine_stream(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, batches: int = 3
) -> DataFrame:
    """Replay staging rows in ingestion order, upserting each batch of changes through the refinement stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox("card_transactions", "consumed_files")
    for batch_df in split_by_time(dataset.read("card_staging"), "ingested_at", batches):
        warehouse["card_staging"].append(batch_df)
        card_changes.refine(warehouse, now=now)
    return warehouse["card_transactions"].read()


def card_stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream, dropping redelivered records but keeping corrections."""
    warehouse = Dataset(spark, data_dir).sandbox("card_staging")
    card_changes.drop_redeliveries(warehouse)
    return warehouse["first_deliveries"].read()


def card_stream_hourly_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an hourly approval summary by transaction time, including late-arriving records."""
    warehouse = Dataset(spark, data_dir).sandbox("card_staging")
    card_changes.track_hourly_approvals(warehouse)
    return warehouse["hourly_approvals"].read()


def card_stream_dq_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality defects in incoming records per ingestion hour."""
    warehouse = Dataset(spark, data_dir).sandbox("card_staging")
    card_changes.track_hourly_defects(warehouse)
    return warehouse["hourly_defects"].read()


def credit_stream_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's repayment state from credit records that may arrive out of order."""
    warehouse = Dataset(spark, data_dir).sandbox("credit_records")
    credit.track_customers(warehouse, "credit_records")
    return warehouse["customer_state"].read()
