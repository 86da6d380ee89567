"""Feature hashing, training, persistence and evaluation shared by the two risk models."""

import uuid
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.conversions import safe_divide
from lendlake.sources.scratch import persisted
from lendlake.sources.warehouse import Warehouse

_NUM_HASH_FEATURES = 2**13
_SCORE_BINS = 10_000
# Fixed-strength L2 regularization, so a rare category needs enough evidence before it affects a score.
_PRIOR_PRECISION = 5.0


def with_features(
    df: DataFrame, numeric: Mapping[str, Column], categorical: Mapping[str, Column]
) -> DataFrame:
    """Add a ``features`` vector. Feature hashing needs no pass over the data and handles unseen categories.

    Numeric features should be centred on their typical value, since nulls are treated as 0.
    """
    inputs = {f"_{name}": value.cast("double") for name, value in numeric.items()}
    inputs |= {f"_{name}": value.cast("string") for name, value in categorical.items()}
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=list(inputs), outputCol="features"
    )
    return hasher.transform(df.withColumns(inputs)).drop(*inputs)


def fit(examples: DataFrame, label_col: str, model_folder: str) -> None:
    """Fit a logistic regression on ``features`` and a boolean label, and save it under ``model_folder``.

    One all-zero example per class is added as a prior, so that even an empty training set produces a model.
    """
    prior_df = examples.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias(label_col)
    )
    prior_df = with_features(prior_df, {"nothing": F.lit(None)}, {})
    train_df = (
        examples.select(label_col, "features")
        .union(prior_df)
        .withColumn(label_col, F.col(label_col).cast("double"))
    )
    with persisted(train_df):
        reg_param = _PRIOR_PRECISION / train_df.count()
        estimator = LogisticRegression(
            labelCol=label_col,
            regParam=reg_param,
            standardization=False,
            maxIter=20,
            tol=1e-3,
        )
        model = estimator.fit(train_df)
    model.save(f"{model_folder}/classifier")


def with_probability(df: DataFrame, model_folder: str, output_col: str) -> DataFrame:
    """Replace ``features`` with the positive-class probability predicted by the model in ``model_folder``."""
    model = LogisticRegressionModel.load(f"{model_folder}/classifier")
    scored_df = model.transform(df).withColumn(
        output_col, vector_to_array(F.col("probability"))[1]
    )
    return scored_df.drop("features", "rawPrediction", "probability", "prediction")


def evaluate_scores(scores: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row of holdout metrics: row count, ROC AUC, and the predicted and actual positive rates.

    Scores are first aggregated into a fixed number of bins, so ranking never requires sorting the rows.
    """
    bins_df = scores.groupBy(F.floor(F.col(score_col) * _SCORE_BINS).alias("bin")).agg(
        F.count_if(F.col(label_col)).alias("true"),
        F.count_if(~F.col(label_col)).alias("false"),
        F.sum(score_col).alias("expected"),
    )
    positives = F.col("true")
    negatives = F.col("false")
    ranked_df = bins_df.withColumn(
        "outranked", F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    )
    return ranked_df.agg(
        F.sum(positives + negatives).alias("held_out_rows"),
        safe_divide(
            F.sum(positives * F.col("outranked")),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("area_under_roc"),
        safe_divide(F.sum("expected"), F.sum(positives + negatives)).alias(
            "mean_score"
        ),
        safe_divide(F.sum(positives), F.sum(positives + negatives)).alias(
            "actual_share"
        ),
    )


def new_model_folder(warehouse: Warehouse, model_name: str) -> str:
    """Return a unique path for saving a model before ``promote_model`` makes it current. Earlier versions are kept."""
    return f"{warehouse.root}/models/{model_name}-{uuid.uuid4().hex}"


def promote_model(warehouse: Warehouse, model_name: str, model_folder: str) -> None:
    """Register the fully saved model in ``model_folder`` as the current version of ``model_name``."""
    warehouse["current_models"].set_property(
        model_name, model_folder.removeprefix(warehouse.root)
    )


def get_current_model_folder(warehouse: Warehouse, model_name: str) -> str:
    """Return the folder of the most recently promoted version of ``model_name``."""
    model_folders = warehouse["current_models"].properties
    if model_name not in model_folders:
        raise FileNotFoundError(
            f"no {model_name} model has been trained in {warehouse.root}"
        )
    return warehouse.root + model_folders[model_name]
