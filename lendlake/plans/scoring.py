"""Model scores, customer segments and recommendations."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lendlake.models import anomalies, collections, decline_risk, default_risk, segments
from lendlake.sources.dataset import AS_OF, Dataset

# Train/test cutoff: models are trained on earlier data and evaluated on later data.
HOLDOUT_START = datetime(2025, 7, 1, tzinfo=UTC)


def credit_default_scoring(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Train a model of late or missed payment risk on credit records before the cutoff, and score the holdout set."""
    warehouse = Dataset(spark, data_dir).sandbox("credit_records")
    return default_risk.train(warehouse, held_out_from.date(), "credit_records")


def card_decline_model(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Train a decline probability model on card transactions before the cutoff, and score the holdout set."""
    return decline_risk.train(
        Dataset(spark, data_dir).sandbox("card_transactions"), held_out_from
    )


def credit_customer_clusters(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by age, income and transaction behaviour."""
    return segments.publish_segments(
        Dataset(spark, data_dir).sandbox("credit_records"), now.year, "credit_records"
    )


def card_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for each transaction amount relative to its card and merchant."""
    return anomalies.compute_anomaly_scores(
        Dataset(spark, data_dir).read("card_transactions")
    )


def credit_collections_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the collections action and priority with the best expected outcome for each delinquent customer."""
    return collections.recommend_collection_actions(
        Dataset(spark, data_dir).read_spread("credit_records")
    )
