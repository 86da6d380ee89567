"""Validate raw card records and parse them into typed columns."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from lendlake.functions.calendar import utc_date
from lendlake.functions.json_values import json_type
from lendlake.operators.joins import flag_matches
from lendlake.operators.records import with_fields, with_json
from lendlake.schemas import CARD_FIELDS, Field
from lendlake.sources.card_stage import split_arrays
from lendlake.sources.scratch import materialize

# Strings that source systems use for missing values.
NULL_TOKENS = ("NULL", "")
SMALL_AMOUNT_THRESHOLD = 600

ROW_IDS_PER_FILE = 1_000_000_000
BAD_FILE = "BAD_FILE"


def checked_elements(files: DataFrame) -> DataFrame:
    """Split staged files into JSON array elements, with a rejection ``reason`` for those that cannot be loaded.

    A file that is not a single JSON array is rejected entirely; a duplicate key rejects only its element.
    """
    return split_arrays(files).withColumnRenamed("file_name", "source_file")


def to_staging_rows(elements: DataFrame, now: datetime) -> DataFrame:
    """Convert valid elements to staging rows.

    ``row_id`` is unique and increases with ``file_number`` and position in the file, so a correction sorts after
    its original even when both arrive in the same load.
    """
    row_id = F.col("file_number") * ROW_IDS_PER_FILE + F.col("file_row")
    valid = elements.filter(F.col("reason").isNull() & F.col("file_row").isNotNull())
    return valid.select(
        row_id.alias("row_id"),
        "source_file",
        F.lit(now).alias("ingested_at"),
        "raw_json",
        "file_row",
    )


def to_quarantine_rows(elements: DataFrame, now: datetime) -> DataFrame:
    """Convert rejected elements to quarantine rows. ``file_row`` is null for a rejected file."""
    rejected = elements.filter(F.col("reason").isNotNull())
    return rejected.select(
        "source_file", "file_row", "raw_json", "reason", F.lit(now).alias("rejected_at")
    )


def flag_loaded_files(files: DataFrame, staging: DataFrame) -> DataFrame:
    """Add ``already_loaded``, which is true if staging has rows from a file with the same ``file_name``."""
    return flag_matches(
        files,
        staging.select(F.col("source_file").alias("file_name")),
        "file_name",
        "already_loaded",
    )


def summarize_file_outcomes(elements: DataFrame) -> DataFrame:
    """Return each file's ``status`` and its counts of parsed, loaded and rejected elements."""
    file_columns = [
        column
        for column in elements.columns
        if column not in ("file_row", "raw_json", "reason")
    ]
    is_rejected = F.col("reason").isNotNull()
    is_bad_file = F.bool_or(is_rejected & F.isnull("file_row"))
    rejected_count = F.count_if(is_rejected & F.isnotnull("file_row"))
    outcomes = elements.groupBy(*file_columns).agg(
        F.when(is_bad_file, BAD_FILE)
        .when(rejected_count > 0, "PARTIAL")
        .otherwise("LOADED")
        .alias("status"),
        F.count("file_row").alias("rows_parsed"),
        (F.count("file_row") - rejected_count).alias("rows_loaded"),
        rejected_count.alias("rows_rejected"),
    )
    return outcomes.withColumnRenamed("source_file", "file_name")


def build_load_report(files: DataFrame, staging: DataFrame) -> DataFrame:
    """Build a dry-run load report using ``summarize_file_outcomes``, marking already loaded files as skipped."""
    flagged = flag_loaded_files(files, staging)
    outcomes = summarize_file_outcomes(
        checked_elements(flagged.filter(~F.col("already_loaded")))
    )
    outcomes = outcomes.select(
        "file_name", "status", "rows_parsed", "rows_loaded", "rows_rejected"
    )
    return outcomes.union(
        flagged.filter("already_loaded").select(
            "file_name", *map(F.lit, ["SKIPPED", 0, 0, 0])
        )
    )


def with_card_fields(
    staging: DataFrame, fields: Sequence[Field] = CARD_FIELDS
) -> DataFrame:
    """Add typed columns from a ``raw_json`` string or a ``raw`` variant. Missing values and failed casts are null."""
    source_column = "raw_json" if "raw_json" in staging.columns else "raw"
    typed = with_fields(staging, source_column, CARD_FIELDS, fields, NULL_TOKENS)
    return typed.select(*staging.columns, *[field.column for field in fields])


def to_typed_records(staging: DataFrame, amount_scale: int = 0) -> DataFrame:
    """Parse batch or streaming staging rows into typed card records with lineage columns.

    Amounts default to whole units, as in the analytical table; an ``amount_scale`` of 2 preserves cents.
    """
    fields = [
        (
            replace(f, data_type=DecimalType(38, amount_scale))
            if f.column == "amount"
            else f
        )
        for f in CARD_FIELDS
    ]
    lineage = [
        column for column in ("row_id", "source_file") if column in staging.columns
    ]
    return with_card_fields(staging, fields).select(
        *lineage, *[field.column for field in fields], "ingested_at"
    )


def extract_transaction_details(staging: DataFrame) -> DataFrame:
    """Extract the card number and transaction details of each staging row, keeping the raw timestamp string."""
    raw_timestamp_field = Field("transaction.timestamp", "tx_timestamp", StringType())
    typed = with_card_fields(
        staging, [*CARD_FIELDS, raw_timestamp_field]
    ).withColumnRenamed("transaction_type", "tx_type")
    detail_columns = [
        "transaction_id",
        "amount",
        "currency",
        "approved",
        "tx_type",
        "tx_timestamp",
    ]
    return typed.select("row_id", "card_number", *detail_columns, "ingested_at")


def filter_small_transactions(
    staging: DataFrame, threshold: int = SMALL_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return staged transactions whose amount, in whole units, is below ``threshold``."""
    small_transactions = to_typed_records(staging).filter(F.col("amount") < threshold)
    return small_transactions.select(
        "row_id", "transaction_id", "amount", F.col("transaction_type").alias("tx_type")
    )


def compute_rounding_differences(staging: DataFrame) -> DataFrame:
    """Compute the difference between stored whole-unit amounts and source amounts per ingestion date and currency.

    This is the expected discrepancy when reconciling the analytical table against source system totals.
    """
    sent_amount = F.col("sent_amount")
    stored_amount = F.col("amount")
    typed = with_card_fields(
        staging,
        [*CARD_FIELDS, Field("transaction.amount", "sent_amount", DecimalType(38, 2))],
    )
    daily_totals = (
        typed.filter(sent_amount.isNotNull())
        .groupBy(utc_date("ingested_at").alias("ingestion_date"), "currency")
        .agg(
            F.count("*").alias("records"),
            F.count_if(sent_amount != stored_amount.cast("decimal(38,2)")).alias(
                "rounded_records"
            ),
            F.sum(sent_amount).alias("sent_total"),
            F.sum(stored_amount).alias("stored_total"),
        )
    )
    difference = F.col("stored_total").cast("decimal(37,2)") - F.col("sent_total").cast(
        "decimal(37,2)"
    )
    return daily_totals.withColumn("difference", difference)


def profile_json_paths(staging: DataFrame) -> DataFrame:
    """Return every path and value type in the raw JSON, with its record count and first and last seen times.

    Records are first grouped by schema, so only one sample per schema is flattened, one nesting level at a time.
    """
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    stats_columns = ["shape", "records", "first_seen", "last_seen"]
    level = (
        with_json(staging, "value", F.col("raw_json"))
        .withColumns(
            {"first_seen": F.col("ingested_at"), "last_seen": F.col("ingested_at")}
        )
        .groupBy(F.md5(F.schema_of_variant("value")).alias("shape"))
        .agg(
            F.count("*").alias("records"),
            *time_range_aggs,
            F.any_value("value").alias("value"),
        )
        .select(F.lit("$").alias("json_path"), "value", *stats_columns)
    )
    levels = []
    is_object = F.col("json_kind") == "object"
    while True:
        level = level.withColumn(
            "json_kind", F.coalesce(json_type(F.col("value")), F.lit("unreadable"))
        )
        levels.append(materialize(level))
        if levels[-1].filter(is_object).isEmpty():
            break
        members = F.explode(F.col("value").try_cast("map<string, variant>"))
        level = (
            levels[-1].filter(is_object).select("json_path", members, *stats_columns)
        )
        level = level.select(
            F.concat_ws(".", "json_path", "key").alias("json_path"),
            "value",
            *stats_columns,
        )
    # Keys containing dots can produce the same path twice in a record, so deduplicate to count it once.
    paths = reduce(DataFrame.unionByName, levels).drop("value").distinct()
    return paths.groupBy("json_path", "json_kind").agg(
        F.sum("records").alias("records"), *time_range_aggs
    )
