"""Batch ingestion of the credit feed. Invalid records go to ``credit_rejects`` without failing the load."""

import uuid
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.jobs.ledger import filter_unprocessed_files, iter_pending_file_pages
from lendlake.operators.credit import validation
from lendlake.operators.joins import semi_join
from lendlake.operators.ranking import deduplicate_by_key
from lendlake.schemas import CREDIT_COLUMNS
from lendlake.sources.credit_feed import read_lines, read_page
from lendlake.sources.credit_stage import (
    BATCH_SIZE,
    read_layouts,
    with_layouts,
    write_batches,
)
from lendlake.sources.filesystem import FileSystem
from lendlake.sources.landing import list_files
from lendlake.sources.parallelism import unpack_files
from lendlake.sources.scratch import persisted
from lendlake.sources.table import BatchId, Table
from lendlake.sources.warehouse import Warehouse

STRICT_TABLE = "credit_strict"
LENIENT_TABLE = "credit_lenient"
UNREADABLE_FILE = "*:unreadable_file"


def insert_feed(warehouse: Warehouse, feed: str, fail_fast: bool = False) -> None:
    """Append the feed directly to ``credit_strict`` and record that table's duplicate txids in ``credit_repeated_keys``.

    With ``fail_fast``, an invalid line raises ``FeedError`` before anything is written.
    """
    lines = read_lines(warehouse.spark, [feed], with_ids=fail_fast)
    if fail_fast:
        validation.require_valid(lines)
    with persisted(validation.validate_lines(lines)) as validated_df:
        warehouse[STRICT_TABLE].append(validation.get_valid_records(validated_df))
        warehouse["credit_rejects"].append(
            validation.get_rejected_records(validated_df)
        )
    warehouse["credit_repeated_keys"].replace(
        validation.count_duplicate_keys(warehouse[STRICT_TABLE].read())
    )


def stage_feed(
    warehouse: Warehouse, feed: str, stage: str, batch_size: int = BATCH_SIZE
) -> None:
    """Stage new feed files as Parquet batches.

    Lines that fail even lenient validation are rejected here. Each output directory is published atomically.
    """
    fs = FileSystem(warehouse.spark, stage)
    rejects = warehouse["credit_rejects"]
    fs.make_folder(stage)
    for page, batch_id in iter_pending_file_pages(
        warehouse, "credit_feed", partial(_list_new_files, feed), rejects
    ):
        output_dir = f"{stage}/batches-{uuid.uuid5(uuid.NAMESPACE_URL, f'{rejects.path}#{batch_id.batch}')}"
        lines = read_page(warehouse.spark, page)
        with persisted(validation.validate_lines(lines, strict=False)) as validated_df:
            if not fs.exists(output_dir):
                temp_dir = f"{stage}/_pending-{uuid.uuid4()}"
                write_batches(
                    validation.get_valid_records(validated_df), temp_dir, batch_size
                )
                if not fs.rename(temp_dir, output_dir):
                    raise OSError(f"could not publish {temp_dir} as {output_dir}")
                warehouse.staged_in_this_run[stage].append(output_dir)
            rejects.append(validation.get_rejected_records(validated_df), batch_id)


def _list_new_files(folder: str, ledger: Table) -> DataFrame:
    return filter_unprocessed_files(list_files(ledger.spark, folder), ledger)


def load_stage(
    warehouse: Warehouse,
    stage: str,
    table: str = LENIENT_TABLE,
    strict: bool = False,
    keep_history: bool = True,
    max_files_per_batch: int | None = None,
) -> None:
    """Append each staged Parquet file to the table exactly once, matching columns by exact name.

    Files may have different schemas, and an unreadable file is quarantined as a whole. Per-file control totals are
    written to ``credit_load_history``.
    """
    spark = warehouse.spark
    rejects = warehouse["credit_rejects"]

    def load_page(page: pa.Table, batch_id: BatchId, read_through: bool) -> None:
        files = unpack_files(
            spark, page, partial(with_layouts, read_through=read_through)
        ).toArrow()
        layouts, unreadable_paths = read_layouts(spark, files)
        with persisted(
            validation.validate_staged(layouts, strict or table == STRICT_TABLE)
        ) as validated_df:
            is_readable = pc.invert(
                pc.is_in(files["path"], pa.array(unreadable_paths, pa.string()))
            )
            files_df = validated_df.sparkSession.createDataFrame(
                files.append_column("is_readable", is_readable)
            )
            files_df = files_df.withColumnRenamed("file_name", "source_file")
            warehouse[table].append(
                validation.get_valid_records(validated_df).select(*CREDIT_COLUMNS),
                batch_id,
            )
            if keep_history:
                totals_df = files_df.coalesce(1).join(
                    F.broadcast(validation.compute_control_totals(validated_df)),
                    "path",
                    "left",
                )
                count_columns = [
                    name for name in totals_df.columns if name.startswith("rows_")
                ]
                warehouse["credit_load_history"].append(
                    totals_df.fillna(0, count_columns), batch_id
                )
            unreadable_df = files_df.filter(~F.col("is_readable")).select(
                "source_file", F.lit(UNREADABLE_FILE).alias("reason")
            )
            rejects.append(
                validation.get_rejected_records(validated_df).unionByName(
                    unreadable_df, allowMissingColumns=True
                ),
                batch_id,
            )

    list_pending_files = partial(_list_new_files, stage)
    for page, batch_id in iter_pending_file_pages(
        warehouse, f"{table}_stage", list_pending_files, rejects, max_files_per_batch
    ):
        try:
            load_page(page, batch_id, read_through=False)
        except Py4JJavaError as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            load_page(page, batch_id, read_through=True)


def batch_load(
    warehouse: Warehouse,
    feed: str,
    stage: str,
    table: str = STRICT_TABLE,
    batch_size: int = BATCH_SIZE,
) -> list[str]:
    """Stage the feed as Parquet, load the stage with strict validation, and purge the loaded batches.

    Only batches staged by this run, including its failed attempts, are purged. Files from other producers or earlier
    runs are loaded once and left in place. Return the paths remaining in the stage.
    """
    stage_feed(warehouse, feed, stage, batch_size)
    load_stage(warehouse, stage, table, strict=True, keep_history=False)
    fs = FileSystem(warehouse.spark, stage)
    for staged_dir in warehouse.staged_in_this_run.pop(stage, []):
        fs.remove(staged_dir)
    return [f"{stage}/{name}" for name in fs.names_in(stage)]


def upsert_feed(
    warehouse: Warehouse, lines: DataFrame, table: str = LENIENT_TABLE
) -> None:
    """Upsert numbered feed lines into a credit table, keeping only the latest record for each loan.

    Timestamp ties go to the last line in the feed. Duplicate txids already in the table are also deduplicated.
    """
    target = warehouse[table]
    with persisted(validation.validate_lines(lines)) as validated_df:
        warehouse["credit_rejects"].append(
            validation.get_rejected_records(validated_df)
        )
        updates_df = validation.get_valid_records(validated_df).withColumn(
            "customer_json", F.to_json("customer")
        )

        def get_affected_rows(df: DataFrame) -> DataFrame:
            return semi_join(
                df,
                updates_df.select("txid").union(
                    validation.count_duplicate_keys(df).select("txid")
                ),
                "txid",
            )

        def get_latest_records(df: DataFrame) -> DataFrame:
            candidates_df = df.unionByName(
                updates_df.select(*df.columns, "line_id"), allowMissingColumns=True
            )
            tiebreakers = [
                (
                    F.to_json(name) if name == "customer" else F.col(name)
                ).asc_nulls_last()
                for name in df.columns
            ]
            return deduplicate_by_key(
                candidates_df,
                "txid",
                [F.desc("record_ts"), F.desc("line_id"), *tiebreakers],
            )

        target.overlay(lambda df: get_latest_records(get_affected_rows(df)), "txid")
