"""Predict the risk of late payment or default from loan terms and customer attributes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions import credit_rules as rules
from lendlake.models import classifier
from lendlake.operators.credit.customers import with_customer_fields
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.warehouse import Warehouse

_MODEL_NAME = "default_risk"


def _with_features(records: DataFrame) -> DataFrame:
    """Add the ``features`` column, which excludes repayment history and customer identifiers."""
    age = F.year("record_ts") - F.year("dob")
    numeric_features = {
        "amount": F.log(F.col("loan_amount") / 10_000),
        "rate": F.log(F.col("interest_rate") / 6),
        "tenor": F.log(F.col("tenor_months") / 48),
        "frequency": F.log(F.col("monthly_transactions") / 40),
        "ticket": F.log(F.col("avg_transaction_amount") / 80),
        "income": F.log(F.col("annual_income") / 60_000),
        "age": F.log(age / 45),
    }
    categorical_features = {
        name: F.col(name)
        for name in ("credit_product", "common_category", "employment_status")
    }
    enriched = with_customer_fields(
        records, "dob", "annual_income", "employment_status"
    )
    featurized = classifier.with_features(
        enriched,
        numeric_features,
        categorical_features | {"age_band": rules.assign_band(age, rules.AGE_BANDS)},
    )
    return featurized.select(*records.columns, "features")


def train(
    warehouse: Warehouse, held_out_from: date, credit_table: str = "credit_lenient"
) -> DataFrame:
    """Train on records before ``held_out_from``, save the model, and return its scores on the holdout set.

    The scores are published as ``default_risk_scores`` and the evaluation metrics as ``default_risk_quality``.
    """
    labelled = repartition_small_table(warehouse[credit_table].read()).filter(
        F.col("payment_status").isin(*rules.STATUSES)
    )
    examples = _with_features(labelled.withColumn("delinquent", rules.is_delinquent()))
    is_training = F.col("record_ts") < F.lit(held_out_from).cast("timestamp_ntz")
    model_folder = classifier.new_model_folder(warehouse, _MODEL_NAME)
    classifier.fit(examples.filter(is_training), "delinquent", model_folder)
    classifier.promote_model(warehouse, _MODEL_NAME, model_folder)

    scored = classifier.with_probability(
        examples.filter(~is_training), model_folder, "risk_score"
    )
    scores = warehouse.publish(
        "default_risk_scores",
        scored.select("txid", "record_ts", "delinquent", "risk_score"),
    )
    warehouse.publish(
        "default_risk_quality",
        classifier.evaluate_scores(scores, "delinquent", "risk_score"),
    )
    return scores


def score(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Add the saved model's ``risk_score`` to new credit records."""
    model_folder = classifier.get_current_model_folder(warehouse, _MODEL_NAME)
    return classifier.with_probability(
        _with_features(records), model_folder, "risk_score"
    )
