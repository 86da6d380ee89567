"""Ingestion and export of card files."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.jobs import card_ingest
from lendlake.jobs.card_maintenance import upsert_pending
from lendlake.operators.cards import changes, raw
from lendlake.sources import card_stage
from lendlake.sources.archive import restore_card_files
from lendlake.sources.dataset import AS_OF, Dataset
from lendlake.sources.scratch import create_scratch_folder
from lendlake.sources.warehouse import Warehouse
from lendlake.streaming import card_files

_BACKFILL_END = datetime(2026, 1, 12, tzinfo=UTC)


def _create_sandbox_with_stage(
    spark: SparkSession, data_dir: str, *tables: str
) -> tuple[Warehouse, str]:
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox(*tables)
    stage_dir = f"{warehouse.root}/card_stage"
    restore_card_files(dataset.read_spread("card_files"), stage_dir)
    warehouse["card_arrivals"].adopt(dataset.path("card_files"))
    return warehouse, stage_dir


def card_files_to_approvals(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the card pipeline: staged files to raw rows, typed rows, the analytical table and its approval summary."""
    return card_ingest.files_to_approvals(
        *_create_sandbox_with_stage(spark, data_dir), now
    )


def card_raw_load(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load new files into staging, continuing past bad files, and return the new raw rows."""
    warehouse, stage_dir = _create_sandbox_with_stage(spark, data_dir, "card_staging")
    start_version = warehouse["card_staging"].version
    card_ingest.load_stage(warehouse, stage_dir, now)
    loaded_df = raw.with_card_fields(
        warehouse["card_staging"].appended_after(start_version)
    )
    return loaded_df.select(
        "source_file",
        "file_row",
        "ingested_at",
        "raw_json",
        "transaction_id",
        "card_number",
    )


def card_stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the card stage and whether each is already loaded."""
    return card_ingest.stage_listing(
        *_create_sandbox_with_stage(spark, data_dir, "card_staging")
    ).drop("path")


def card_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each staged file would load and how many of its records would be rejected."""
    dataset = Dataset(spark, data_dir)
    files = dataset.read_spread("card_files").select(
        "file_name", F.col("file_text").cast("binary").alias("content")
    )
    return raw.build_load_report(files, dataset.read("card_staging"))


def card_export_json_arrays(
    spark: SparkSession,
    data_dir: str,
    records_per_file: int = card_stage.RECORDS_PER_FILE,
) -> DataFrame:
    """Export the analytical table as gzip files in the source format, and return their records as read back."""
    stage_dir = create_scratch_folder(spark, "card-export")
    card_stage.write_arrays(
        Dataset(spark, data_dir).read_spread("card_transactions"),
        stage_dir,
        records_per_file,
    )
    return raw.with_card_fields(card_stage.read_records(spark, stage_dir)).drop(
        "raw_json"
    )


def card_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each staged file exactly once into an empty staging table, and return its raw rows."""
    warehouse, stage_dir = _create_sandbox_with_stage(spark, data_dir)
    card_files.load_raw(warehouse, stage_dir, every=None)
    loaded_df = raw.with_card_fields(warehouse["card_staging"].read())
    return loaded_df.select(
        "source_file", "file_row", "ingested_at", "raw_json", "transaction_id"
    )


def card_load_and_refine(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    by_hand_before: datetime = _BACKFILL_END,
) -> DataFrame:
    """Backfill the older files in batch, let the stream load the rest and refine, then show that a rerun is a no-op.

    Return the analytical table with the total and pending staging row counts.
    """
    warehouse, stage_dir = _create_sandbox_with_stage(
        spark, data_dir, "card_staging", "consumed_files", "card_transactions"
    )
    # Upsert the existing staging rows before any new file, regardless of their timestamps.
    upsert_pending(warehouse, now, one_at_a_time=True)
    card_ingest.load_stage(warehouse, stage_dir, now, by_hand_before)
    card_files.load_and_refine(warehouse, stage_dir, every=None, now=now)
    card_ingest.load_stage(warehouse, stage_dir, now)
    upsert_pending(warehouse, now, one_at_a_time=True)
    staging = warehouse["card_staging"].read()
    pending = changes.get_pending_rows(staging, warehouse["consumed_files"].read())
    counts = {"staging_rows": staging.count(), "pending_rows": pending.count()}
    columns = {name: F.lit(count).cast("long") for name, count in counts.items()}
    return warehouse["card_transactions"].read().withColumns(columns)


def card_chained_ingest(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Stream staged files into staging and new transactions into the analytical table, and return that table."""
    warehouse, stage_dir = _create_sandbox_with_stage(
        spark, data_dir, "card_transactions"
    )
    card_files.chained_ingest(warehouse, stage_dir, every=None, now=now)
    return warehouse["card_transactions"].read()


def card_fan_out(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fan out one load to staging, a copy with offset ids and the insert-only merge, and return totals per sink."""
    warehouse, stage_dir = _create_sandbox_with_stage(
        spark, data_dir, "card_transactions"
    )
    start_version = warehouse["card_transactions"].version
    card_files.fan_out(warehouse, stage_dir, every=None, now=now)
    sink_dfs = {
        "staging": raw.to_typed_records(warehouse["card_staging"].read()),
        "shifted": warehouse["shifted_transactions"].read(),
        "merged": warehouse["card_transactions"].appended_after(start_version),
    }
    totals = [
        df.agg(
            F.lit(sink).alias("consumer"),
            F.count("*").alias("row_count"),
            F.sum(F.col("transaction_id").cast("decimal(38,0)")).alias("id_sum"),
            F.sum("amount").alias("amount_sum"),
        )
        for sink, df in sink_dfs.items()
    ]
    return reduce(DataFrame.unionByName, totals)
