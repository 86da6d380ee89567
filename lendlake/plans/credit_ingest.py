"""Ingestion, validation and export of credit records, and SQL database setup."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.jobs import credit_ingest, database
from lendlake.operators.credit import validation
from lendlake.operators.credit.customers import serialize_customer, with_customer
from lendlake.sources.archive import restore_feed_lines
from lendlake.sources.credit_feed import read_json_lines, write_json_lines
from lendlake.sources.credit_stage import BATCH_SIZE
from lendlake.sources.dataset import Dataset
from lendlake.sources.scratch import create_scratch_folder
from lendlake.sources.warehouse import Warehouse
from lendlake.streaming.credit import auto_ingest
from lendlake.streaming.runner import draining


def _create_sandbox_with_feed(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, str]:
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox()
    feed_dir = f"{warehouse.root}/credit_feed"
    restore_feed_lines(dataset.read("credit_feed"), feed_dir)
    return warehouse, feed_dir


def create_project_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the six tables of the SQL database, migrate the existing rows into them, and return their sizes."""
    warehouse = Dataset(spark, data_dir).sandbox(
        "credit_records", "card_staging", "card_transactions"
    )
    return database.create_tables(
        warehouse, f"{warehouse.root}/database", "lendlake_sandbox", "credit_records"
    )


def credit_strict_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed files directly into the strict table and return it."""
    warehouse, feed_dir = _create_sandbox_with_feed(spark, data_dir)
    credit_ingest.insert_feed(warehouse, feed_dir)
    return serialize_customer(warehouse["credit_strict"].read())


def credit_batch_load(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Stage the feed as Parquet batches, load them into the strict table, purge them, and return the table."""
    warehouse, feed_dir = _create_sandbox_with_feed(spark, data_dir)
    credit_ingest.batch_load(
        warehouse, feed_dir, f"{warehouse.root}/credit_stage", batch_size=batch_size
    )
    return serialize_customer(warehouse["credit_strict"].read())


def credit_auto_ingest(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Stage the feed as Parquet batches while a streaming query appends them to the lenient table, and return it."""
    warehouse, feed_dir = _create_sandbox_with_feed(spark, data_dir)
    stage_dir = create_scratch_folder(spark, "credit-stage")
    with draining(
        auto_ingest(warehouse, stage_dir, every="250 milliseconds", keep_history=False)
    ):
        credit_ingest.stage_feed(warehouse, feed_dir, stage_dir, batch_size)
    return serialize_customer(warehouse["credit_lenient"].read())


def credit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the credit table, keeping the latest record for each loan, and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox("credit_records")
    credit_ingest.upsert_feed(
        warehouse, dataset.read_spread("credit_feed"), "credit_records"
    )
    return serialize_customer(warehouse["credit_records"].read())


def credit_export_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the credit table as gzip JSON lines in the feed's format, and return them as read back."""
    export_dir = create_scratch_folder(spark, "credit-export")
    write_json_lines(
        with_customer(Dataset(spark, data_dir).read_spread("credit_records")),
        export_dir,
    )
    return serialize_customer(read_json_lines(spark, export_dir))


def credit_feed_fail_fast(
    spark: SparkSession, data_dir: str, fail: bool = False
) -> DataFrame:
    """Report where and why a fail-fast load would stop in each feed file; with ``fail``, raise the error instead."""
    lines = Dataset(spark, data_dir).read_spread("credit_feed")
    if fail:
        validation.require_valid(lines)
    return validation.find_first_errors(lines)


def credit_feed_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per feed file: blank lines, and the lines that the tables would accept or reject."""
    return validation.compute_feed_control_totals(
        Dataset(spark, data_dir).read_spread("credit_feed")
    )


def credit_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every violation of the strict and lenient schemas for each feed line."""
    return validation.find_schema_violations(
        Dataset(spark, data_dir).read_spread("credit_feed")
    )


def credit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the credit table, distinguishing exact duplicates from conflicting records."""
    return validation.describe_duplicate_keys(
        Dataset(spark, data_dir).read("credit_records")
    )
