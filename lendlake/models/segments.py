"""Customer segmentation by k-means clustering on age, income and transaction behaviour."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.credit.customers import filter_with_email
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.scratch import materialize
from lendlake.sources.warehouse import Warehouse

FEATURES = ("age", "log_income", "log_ticket", "frequency")


def build_customer_features(records: DataFrame, year: int) -> DataFrame:
    """Average each feature per customer, using only records where all four features are present."""
    record_features = filter_with_email(records, "dob", "annual_income").select(
        "email",
        (year - F.year("dob")).alias("age"),
        F.log("annual_income").alias("log_income"),
        F.log("avg_transaction_amount").alias("log_ticket"),
        F.col("monthly_transactions").alias("frequency"),
    )
    return (
        record_features.dropna()
        .groupBy("email")
        .agg(*[F.avg(name).alias(name) for name in FEATURES])
    )


def with_segments(
    customers: DataFrame, segments: int = 5, num_inits: int = 3
) -> DataFrame:
    """Add a ``segment`` by k-means on the standardised features, using the best of ``num_inits`` initialisations."""
    count, *feature_stats = customers.agg(
        F.count("*"), *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    if count < 2:
        return customers.withColumn("segment", F.lit(0))
    scaled = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    featurized = customers.withColumn("features", array_to_vector(F.array(*scaled)))

    @inheritable_thread_target(customers.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, tol=0.02, predictionCol="segment").fit(
            featurized
        )

    with ThreadPoolExecutor(num_inits) as pool:
        best_model = min(
            pool.map(fit, range(num_inits)),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(featurized).drop("features")


def publish_segments(
    warehouse: Warehouse,
    year: int,
    credit_table: str = "credit_lenient",
    segments: int = 5,
) -> DataFrame:
    """Publish and return ``customer_clusters``, and publish segment sizes and feature means as ``cluster_profiles``."""
    customers = materialize(
        build_customer_features(
            repartition_small_table(warehouse[credit_table].read()), year
        )
    )
    clusters = warehouse.publish(
        "customer_clusters", with_segments(customers, segments)
    )
    means = [F.avg(name).alias(name) for name in FEATURES]
    warehouse.publish(
        "cluster_profiles",
        clusters.groupBy("segment").agg(F.count("*").alias("customers"), *means),
    )
    return clusters
