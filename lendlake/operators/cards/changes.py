"""Change data capture (CDC) from staged card records to the analytical table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.cards.raw import to_typed_records
from lendlake.operators.joins import flag_matches, lookup_join, anti_join
from lendlake.operators.ordered import (
    first_after,
    last_before,
    with_window_measures,
    sum_before,
)
from lendlake.schemas import PAYLOAD_COLUMNS
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.scratch import materialize

KEY = "transaction_id"
ID_OFFSET = 1_000_000_000
INSERT = "INSERT"

# The order in which changes took effect, and the payload columns that a change can update.
CHANGE_ORDER = ("ingested_at", "row_id", "source_file")
VALUE_COLUMNS = tuple(column for column in PAYLOAD_COLUMNS if column != KEY)


def get_pending_rows(staging: DataFrame, consumed_files: DataFrame) -> DataFrame:
    """Return the staging rows of unconsumed files without marking them as consumed."""
    return anti_join(staging, consumed_files, "source_file")


def to_changes(staging: DataFrame) -> DataFrame:
    """Return typed records with an ``action``, which is always an insert because staging is append-only."""
    return to_typed_records(staging).withColumn("action", F.lit(INSERT))


def filter_inserts(changes: DataFrame) -> DataFrame:
    """Return the changes whose action is an insert or null."""
    return changes.filter(F.col("action").isNull() | (F.col("action") == INSERT))


def get_pending_files(staging: DataFrame, consumed_files: DataFrame) -> DataFrame:
    """Return one row per unconsumed file, with its number of ``rows`` and its ``first_ingested_at``."""
    files = staging.groupBy("source_file").agg(
        F.count("*").alias("rows"), F.min("ingested_at").alias("first_ingested_at")
    )
    return files.join(
        consumed_files.select("source_file").distinct(), "source_file", "left_anti"
    )


def get_pending_changes(staging: DataFrame, consumed_files: DataFrame) -> DataFrame:
    """Return unconsumed changes, filtering on the oldest pending ingestion time so the scan can skip older data."""
    oldest_ingested_at = (
        summarize_backlog(staging, consumed_files).select("oldest_ingested_at").scalar()
    )
    return to_changes(
        repartition_small_table(
            get_pending_rows(
                staging.filter(F.col("ingested_at") >= oldest_ingested_at),
                consumed_files,
            ),
            staging,
        )
    )


def summarize_backlog(staging: DataFrame, consumed_files: DataFrame) -> DataFrame:
    """Return one row with a ``has_data`` flag, pending row and file counts, and the oldest pending ingestion time."""
    return get_pending_files(staging, consumed_files).agg(
        (F.count("*") > 0).alias("has_data"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("pending_rows"),
        F.count("*").alias("pending_files"),
        F.min("first_ingested_at").alias("oldest_ingested_at"),
    )


def has_pending_changes(staging: DataFrame, consumed_files: DataFrame) -> bool:
    """Return whether there are unconsumed changes for downstream steps to process."""
    return not get_pending_files(staging, consumed_files).isEmpty()


def to_transactions(records: DataFrame, now: datetime) -> DataFrame:
    """Convert typed records to the analytical table's schema, with ``loaded_at`` set to ``now``."""
    return records.select(
        *PAYLOAD_COLUMNS, "source_file", F.lit(now).alias("loaded_at")
    )


def offset_ids(
    records: DataFrame, offset: int = ID_OFFSET, limit: int | None = None
) -> DataFrame:
    """Drop records with a null id and add ``offset`` to the remaining ids. An id that overflows becomes null."""
    shifted = records.filter(F.col(KEY).isNotNull()).withColumn(
        KEY, F.try_add(KEY, F.lit(offset))
    )
    return shifted if limit is None else shifted.limit(limit)


def null_id_salt() -> Column:
    """Return a salt that puts each record with a null id in its own group, so null is never a hot key."""
    return F.when(
        F.col(KEY).isNull(),
        F.concat_ws(" ", F.unix_micros("ingested_at"), "row_id", "source_file"),
    )


def get_net_changes(records: DataFrame, first_file: bool = False) -> DataFrame:
    """Deduplicate to the latest change per id, keeping all changes with a null id.

    ``source_file`` comes from the latest change, or from the earliest if ``first_file`` is set. The latter matches
    the result of applying a new id's changes one at a time.
    """
    sort_key = F.struct(*CHANGE_ORDER)
    lineage = F.min(sort_key) if first_file else F.max(sort_key)
    net_changes = records.groupBy(KEY, null_id_salt()).agg(
        F.max_by(F.struct(*VALUE_COLUMNS), sort_key).alias("last"),
        lineage["source_file"].alias("source_file"),
    )
    return net_changes.select(KEY, "last.*", "source_file")


def filter_to_earliest_file(records: DataFrame) -> DataFrame:
    """Keep each id's records from its earliest file by ``row_id``, plus all records with a null id.

    An insert-only merge of the result is equivalent to merging the files one at a time.
    """
    earliest_files = records.groupBy(KEY).agg(
        F.min_by("source_file", "row_id").alias("_earliest")
    )
    should_keep = F.col(KEY).isNull() | (F.col("source_file") == F.col("_earliest"))
    return (
        lookup_join(records, earliest_files, [KEY])
        .filter(should_keep)
        .drop("_earliest")
    )


def build_change_history(staging: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each transaction. An unchanged redelivery does not create a new version."""
    row_count = staging.count()
    values = F.struct(*VALUE_COLUMNS)
    records = (
        to_typed_records(staging)
        .filter(F.col(KEY).isNotNull())
        .select(*PAYLOAD_COLUMNS, *CHANGE_ORDER)
    )
    records = with_window_measures(
        records, [KEY], CHANGE_ORDER, row_count, previous=last_before(values)
    )
    changed_records = records.filter(~values.eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    versions = with_window_measures(
        changed_records,
        [KEY],
        CHANGE_ORDER,
        row_count,
        earlier=sum_before(F.lit(1)),
        valid_to=first_after(F.col("ingested_at")),
    )
    version = (F.col("earlier") + 1).alias("version")
    valid_from = F.col("ingested_at").alias("valid_from")
    return versions.select(
        KEY, version, *VALUE_COLUMNS, "source_file", valid_from, "valid_to"
    )


def reconcile_layers(
    staging: DataFrame, transactions: DataFrame, consumed_files: DataFrame
) -> DataFrame:
    """Compare each id's latest staged record with the analytical table and mark it missing, different or in sync."""
    values = F.struct(*VALUE_COLUMNS).alias("values")
    staging_summary = materialize(
        to_typed_records(staging)
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count("*").alias("staged_rows"),
            F.max_by(F.struct(values, "source_file"), F.struct(*CHANGE_ORDER)).alias(
                "latest"
            ),
        )
    )
    joined = lookup_join(
        transactions.select(KEY, values),
        staging_summary.select(KEY, "latest"),
        [KEY],
        "inner",
    )
    table_summary = joined.groupBy(KEY).agg(
        F.count("*").alias("table_rows"),
        F.every(F.col("values").eqNullSafe(F.col("latest.values"))).alias("agrees"),
    )
    status = (
        F.when(F.col("agrees").isNull(), "missing")
        .when(F.col("agrees"), "in_sync")
        .otherwise("differs")
    )
    report = staging_summary.join(table_summary, KEY, "left").select(
        KEY,
        "staged_rows",
        F.coalesce("table_rows", F.lit(0)).alias("table_rows"),
        status.alias("status"),
        "latest.source_file",
    )
    report = flag_matches(report, consumed_files, "source_file", "consumed")
    return report.withColumn("pending", ~F.col("consumed")).drop(
        "source_file", "consumed"
    )
