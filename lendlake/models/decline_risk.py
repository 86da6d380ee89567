"""Predict the probability that a card transaction is declined from its attributes and card and merchant history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calendar import resolve_utc_now, epoch_hour
from lendlake.functions.masking import tokenize
from lendlake.models import classifier
from lendlake.operators.joins import lookup_join
from lendlake.sources.filesystem import literal
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.warehouse import Warehouse

_MODEL_NAME = "decline_risk"
# The model identifies cards only by token, never by card number.
_ENTITY_KEYS = ("card_token", "merchant_id")
_NUM_FOLDS = 5
# Smoothing prior, added to both actual and expected declines to shrink each encoding towards the global average.
_PRIOR_DECLINES = 3.0


def _with_card_token_and_fold(transactions: DataFrame) -> DataFrame:
    fold = F.pmod(
        F.xxhash64("transaction_id", "transaction_ts"), F.lit(_NUM_FOLDS)
    ).cast("int")
    return transactions.withColumns(
        {"card_token": tokenize("card_number"), "fold": fold}
    )


def _compute_target_encodings(
    history: DataFrame, entity_key: str, decline_rate: float
) -> DataFrame:
    """Compute the smoothed log ratio of actual to expected declines per card or merchant, overall and out-of-fold."""

    def log_lift(condition: Column) -> Column:
        actual = F.count_if(condition & F.col("declined"))
        expected = F.count_if(condition) * decline_rate
        return F.log((actual + _PRIOR_DECLINES) / (expected + _PRIOR_DECLINES))

    out_of_fold_lifts = F.array(
        *[log_lift(F.col("fold") != fold) for fold in range(_NUM_FOLDS)]
    )
    rows_with_key = history.filter(F.col(entity_key).isNotNull())
    return rows_with_key.groupBy(entity_key).agg(
        log_lift(F.lit(True)).alias("lift"),
        out_of_fold_lifts.alias("lift_without_fold"),
    )


def _with_features(
    transactions: DataFrame, model_folder: str, training: bool = False
) -> DataFrame:
    """Add the ``features`` column. Training rows use out-of-fold encodings to prevent target leakage."""
    lift = F.col("lift_without_fold")[F.col("fold")] if training else F.col("lift")
    encoded = transactions
    for entity_key in _ENTITY_KEYS:
        encodings = transactions.sparkSession.read.parquet(
            literal(f"{model_folder}/{entity_key}")
        )
        encoded = lookup_join(encoded, encodings, [entity_key]).select(
            *encoded.columns, lift.alias(f"{entity_key}_lift")
        )
    numeric_features = {
        entity_key: F.col(f"{entity_key}_lift") for entity_key in _ENTITY_KEYS
    }
    numeric_features["amount"] = F.least(
        F.log(F.coalesce(F.abs("amount") + 1, F.lit(200)) / 200), F.lit(4.0)
    )
    categorical_features = {
        "type": F.col("transaction_type"),
        "currency": F.col("currency"),
        "time_of_day": F.floor(F.pmod(epoch_hour("transaction_ts"), F.lit(24)) / 4),
    }
    return classifier.with_features(
        encoded, numeric_features, categorical_features
    ).select(*transactions.columns, "features")


def train(warehouse: Warehouse, held_out_from: datetime) -> DataFrame:
    """Train on transactions before ``held_out_from``, save the model, and return its scores on the holdout set.

    The scores are published as ``decline_scores`` and the evaluation metrics as ``decline_quality``.
    """
    decided = repartition_small_table(warehouse["card_transactions"].read()).filter(
        F.col("approved").isNotNull()
    )
    labelled = _with_card_token_and_fold(decided).withColumn(
        "declined", ~F.col("approved")
    )
    is_training = F.col("transaction_ts") < F.lit(resolve_utc_now(held_out_from))
    training_set = labelled.filter(is_training)

    model_folder = classifier.new_model_folder(warehouse, _MODEL_NAME)
    decline_rate = (
        training_set.agg(F.avg(F.col("declined").cast("int"))).first()[0] or 0.0
    )
    for entity_key in _ENTITY_KEYS:
        _compute_target_encodings(training_set, entity_key, decline_rate).write.parquet(
            f"{model_folder}/{entity_key}"
        )
    classifier.fit(
        _with_features(training_set, model_folder, training=True),
        "declined",
        model_folder,
    )
    classifier.promote_model(warehouse, _MODEL_NAME, model_folder)

    scored = classifier.with_probability(
        _with_features(labelled.filter(~is_training), model_folder),
        model_folder,
        "decline_score",
    )
    scored = scored.select(
        "transaction_id", "transaction_ts", "declined", "decline_score"
    )
    scores = warehouse.publish("decline_scores", scored)
    warehouse.publish(
        "decline_quality",
        classifier.evaluate_scores(scores, "declined", "decline_score"),
    )
    return scores


def score(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Add the saved model's ``decline_score`` to new transactions."""
    model_folder = classifier.get_current_model_folder(warehouse, _MODEL_NAME)
    scored = classifier.with_probability(
        _with_features(_with_card_token_and_fold(transactions), model_folder),
        model_folder,
        "decline_score",
    )
    return scored.select(*transactions.columns, "decline_score")
