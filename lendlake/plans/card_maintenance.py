"""Maintenance jobs for the analytical table. Each query returns the full updated table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendlake.jobs import card_ingest, card_maintenance
from lendlake.operators.cards.changes import ID_OFFSET
from lendlake.operators.privacy import RETENTION_YEARS
from lendlake.sources.dataset import AS_OF, Dataset


def card_upsert(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Upsert the pending changes: update existing transactions and insert new ones."""
    warehouse = Dataset(spark, data_dir).sandbox(
        "card_transactions", "card_staging", "consumed_files"
    )
    card_maintenance.upsert_pending(warehouse, now)
    return warehouse["card_transactions"].read()


def card_insert_missing(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Insert every staged transaction whose id is not yet in the table."""
    warehouse = Dataset(spark, data_dir).sandbox("card_transactions", "card_staging")
    card_ingest.insert_missing(warehouse, now)
    return warehouse["card_transactions"].read()


def card_offset_keys(
    spark: SparkSession,
    data_dir: str,
    offset: int = ID_OFFSET,
    limit: int | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Append the staged transactions with their ids offset into a separate key range."""
    warehouse = Dataset(spark, data_dir).sandbox("card_transactions", "card_staging")
    card_ingest.append_shifted(warehouse, offset, limit, now)
    return warehouse["card_transactions"].read()


def card_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by transaction id, keeping the most recently loaded row."""
    warehouse = Dataset(spark, data_dir).sandbox("card_transactions")
    card_maintenance.deduplicate(warehouse)
    return warehouse["card_transactions"].read()


def card_retention(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Delete transactions older than the retention period."""
    warehouse = Dataset(spark, data_dir).sandbox("card_transactions")
    card_maintenance.apply_retention(warehouse, now, years)
    return warehouse["card_transactions"].read()


def card_anonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every stored card number with its hash."""
    warehouse = Dataset(spark, data_dir).sandbox("card_transactions")
    card_maintenance.anonymize_cards(warehouse)
    return warehouse["card_transactions"].read()


def card_nightly_maintenance(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the nightly maintenance job: upsert, retention, anonymisation and a row-count snapshot."""
    warehouse = Dataset(spark, data_dir).sandbox(
        "card_transactions", "card_staging", "consumed_files"
    )
    card_maintenance.nightly_maintenance(warehouse, now)
    return warehouse["card_transactions"].read()
