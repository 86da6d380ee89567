"""Detect anomalous transactions using per-card and per-merchant baselines instead of a single fixed threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.card_rules import is_outlier_amount
from lendlake.functions.masking import tokenize
from lendlake.operators.joins import lookup_join

# Number of pseudo-observations that shrink a card or merchant with little history towards the global distribution.
_PRIOR_ROWS = 5
# Standard deviation floor, so that a tiny change does not look extreme for a card or merchant with constant amounts.
_MIN_STDDEV = 0.1


def compute_anomaly_scores(
    transactions: DataFrame, threshold: float = 3.0
) -> DataFrame:
    """Score each transaction by how far its amount deviates from the baselines of its card and its merchant.

    ``card_z`` and ``merchant_z`` are z-scores of the log amount, relative to the card's or merchant's other
    transactions in the same currency. ``anomaly_score`` is their root mean square, or 0 if the amount is null.
    ``over_fixed_limit`` is the result of the fixed-threshold rule, for comparison.
    """
    log_amount = F.col("size")
    df = transactions.withColumn("size", F.log1p(F.abs("amount")))
    mean, variance = (
        value or 0.0
        for value in df.agg(F.avg(log_amount), F.var_pop(log_amount)).first()
    )
    df = centred_df = df.withColumn("size", log_amount - mean)
    for output_col, key_col in (
        ("card_z", "card_number"),
        ("merchant_z", "merchant_id"),
    ):
        party_key = F.when(F.col(key_col).isNotNull(), F.struct(key_col, "currency"))
        stats_df = centred_df.groupBy(party_key.alias("party")).agg(
            F.count(log_amount).alias("rows"),
            F.sum(log_amount).alias("total"),
            F.sum(log_amount * log_amount).alias("squares"),
        )
        joined_df = lookup_join(df.withColumn("party", party_key), stats_df, ["party"])
        df = joined_df.select(
            *df.columns, _leave_one_out_z_score(log_amount, variance).alias(output_col)
        )
    score = F.coalesce(
        F.sqrt((F.col("card_z") ** 2 + F.col("merchant_z") ** 2) / 2), F.lit(0.0)
    )
    return df.select(
        "transaction_id",
        "transaction_ts",
        tokenize("card_number").alias("card_token"),
        "merchant_id",
        "amount",
        "currency",
        "card_z",
        "merchant_z",
        score.alias("anomaly_score"),
        (score >= threshold).alias("is_anomaly"),
        is_outlier_amount().alias("over_fixed_limit"),
    )


def _leave_one_out_z_score(log_amount: Column, global_variance: float) -> Column:
    """Compute a z-score with the row excluded from its group, so an outlier cannot inflate its own baseline."""
    weight = F.coalesce(F.col("rows") - 1, F.lit(0)) + _PRIOR_ROWS
    mean = F.coalesce(F.col("total") - log_amount, F.lit(0.0)) / weight
    sum_squares = (
        F.coalesce(F.col("squares") - log_amount * log_amount, F.lit(0.0))
        + _PRIOR_ROWS * global_variance
    )
    return (log_amount - mean) / F.sqrt(
        F.greatest(sum_squares / weight - mean * mean, F.lit(_MIN_STDDEV**2))
    )
