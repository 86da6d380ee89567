"""Queries on the raw staging table and its change records."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators.cards import changes, raw
from lendlake.sources.dataset import Dataset


def card_typed_view(
    spark: SparkSession, data_dir: str, view: str = "typed_cards"
) -> DataFrame:
    """Register the typed card records and their lineage as a temporary view and return it."""
    raw.to_typed_records(
        Dataset(spark, data_dir).read_spread("card_staging")
    ).createOrReplaceTempView(view)
    return spark.table(view)


def card_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Preview up to ``rows`` arbitrary typed records without parsing the rest."""
    return raw.to_typed_records(
        Dataset(spark, data_dir).read("card_staging").limit(rows)
    )


def card_raw_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the card number and transaction details from the raw JSON, leaving the timestamp unparsed."""
    return raw.extract_transaction_details(
        Dataset(spark, data_dir).read_spread("card_staging")
    )


def card_small_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged transactions with an amount under 600."""
    return raw.filter_small_transactions(
        Dataset(spark, data_dir).read_spread("card_staging")
    )


def card_rounding_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rounding difference between whole-unit amounts and source amounts, per day and currency."""
    return raw.compute_rounding_differences(
        Dataset(spark, data_dir).read_spread("card_staging")
    )


def card_json_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: each path and value type in the raw JSON, with its count and when it was first seen."""
    return raw.profile_json_paths(Dataset(spark, data_dir).read_spread("card_staging"))


def card_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that have not been consumed yet."""
    dataset = Dataset(spark, data_dir)
    return changes.get_pending_changes(
        dataset.read("card_staging"), dataset.read("consumed_files")
    )


def card_change_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether changes are pending and the backlog size, to decide if a downstream step should run."""
    dataset = Dataset(spark, data_dir)
    return changes.summarize_backlog(
        dataset.read("card_staging"), dataset.read("consumed_files")
    )


def card_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every version of each transaction, including those the upsert would overwrite."""
    dataset = Dataset(spark, data_dir)
    return dataset.sandbox().publish(
        "card_history",
        changes.build_change_history(dataset.read_spread("card_staging")),
    )


def card_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest staged record of each transaction against the analytical table."""
    dataset = Dataset(spark, data_dir)
    staging = dataset.read_spread("card_staging")
    transactions = dataset.read("card_transactions")
    return changes.reconcile_layers(
        staging, transactions, dataset.read("consumed_files")
    )
