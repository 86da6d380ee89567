"""Reports on card transactions."""

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators.cards import reports
from lendlake.sources.dataset import Dataset


def card_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the staging and analytical tables."""
    dataset = Dataset(spark, data_dir)
    return reports.count_rows_by_layer(
        staging=dataset.read("card_staging"),
        analytical=dataset.read("card_transactions"),
    )


def card_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest transaction timestamp."""
    return reports.compute_freshness(Dataset(spark, data_dir).read("card_transactions"))


def card_approval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean amount of approved and declined transactions."""
    return reports.summarize_approvals(
        Dataset(spark, data_dir).read("card_transactions")
    )


def card_latest_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently loaded rows."""
    return reports.get_latest_loaded(Dataset(spark, data_dir).read("card_transactions"))


def card_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load latency and the number of late-arriving transactions per month."""
    return reports.compute_load_latency(
        Dataset(spark, data_dir).read("card_transactions")
    )


def card_merchant_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each merchant's monthly transaction count, approval rate, card count and net sales."""
    dataset = Dataset(spark, data_dir)
    return dataset.sandbox().publish(
        "merchant_monthly",
        reports.summarize_merchants_by_month(dataset.read("card_transactions")),
    )


def card_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each approved refund to its preceding purchase, exposing unmatched refunds."""
    return reports.match_refunds(Dataset(spark, data_dir).read("card_transactions"))


def card_masked_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per card, masked for analysts without access to card numbers."""
    return reports.summarize_masked_spend(
        Dataset(spark, data_dir).read("card_transactions")
    )


def card_distinct_cards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of active cards and merchants per month, per year and overall."""
    return reports.estimate_active_cards(
        Dataset(spark, data_dir).read("card_transactions")
    )


def card_heavy_merchants_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchants with at least 0.5% of all transactions, with approximate counts."""
    return reports.estimate_heavy_hitter_merchants(
        Dataset(spark, data_dir).read("card_transactions")
    )
