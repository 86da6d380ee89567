"""Measure drift between new credit records and the portfolio using the population stability index (PSI)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.ordered import with_window_measures, sum_before
from lendlake.sources.scratch import materialize

CATEGORICAL_COLUMNS = ("credit_product", "payment_status", "common_category")
NUMERIC_COLUMNS = (
    "loan_amount",
    "interest_rate",
    "tenor_months",
    "days_past_due",
    "monthly_transactions",
    "avg_transaction_amount",
)
_COUNT_COLUMNS = ("baseline_rows", "feed_rows")
_NUM_BUCKETS = 10


def compute_population_drift(baseline: DataFrame, feed: DataFrame) -> DataFrame:
    """Return baseline and feed row counts per ``field`` and ``bucket``, with each field's ``stability_index``.

    Each category gets its own bucket, as does null. A numeric value's bucket is the number of the baseline's nine
    exact deciles below it. By convention, a PSI below 0.1 indicates no drift and above 0.25 significant drift.
    """
    value_counts = materialize(_count_values(baseline, feed))
    numeric = value_counts.filter(F.col("number").isNotNull())
    stats = (
        numeric.groupBy("field")
        .agg(F.sum("baseline_rows").alias("filled"), F.count("*").alias("values"))
        .collect()
    )
    non_null_count = F.coalesce(
        *(F.when(F.col("field") == s.field, s.filled) for s in stats if s.filled),
        F.lit(1)
    )

    # The k-th decile is below a value if and only if at least k tenths of the baseline values are.
    rows_below = sum_before(F.col("baseline_rows"))
    ranked = with_window_measures(
        numeric, ["field"], ["number"], sum(s.values for s in stats), below=rows_below
    )
    decile = F.least(
        F.call_function("div", _NUM_BUCKETS * F.col("below"), non_null_count),
        F.lit(_NUM_BUCKETS - 1),
    )
    bucketed = ranked.withColumn("bucket", decile.cast("string")).drop("below")
    bucketed = bucketed.unionByName(value_counts.filter(F.isnull("number")))
    bucket_counts = bucketed.groupBy("field", "bucket").agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )
    return bucket_counts.join(
        F.broadcast(_compute_stability_index(bucket_counts)), "field"
    )


def _count_values(baseline: DataFrame, feed: DataFrame) -> DataFrame:
    combined = baseline.select(
        *CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, F.lit(False).alias("is_feed")
    )
    combined = combined.union(
        feed.select(*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS, F.lit(True))
    )
    field_structs = [
        F.struct(
            F.lit(name).alias("field"),
            (F.col(name) if name in CATEGORICAL_COLUMNS else F.lit(None))
            .cast("string")
            .alias("bucket"),
            (F.col(name) if name in NUMERIC_COLUMNS else F.lit(None))
            .cast("decimal(21,2)")
            .alias("number"),
        )
        for name in (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)
    ]
    grouped = combined.select("is_feed", F.inline(F.array(*field_structs))).groupBy(
        "field", "bucket", "number"
    )
    return grouped.agg(
        F.count_if(~F.col("is_feed")).alias("baseline_rows"),
        F.count_if("is_feed").alias("feed_rows"),
    )


def _compute_stability_index(bucket_counts: DataFrame) -> DataFrame:
    """Compute PSI as the sum of (f - b) ln(f / b) over bucket proportions, adding 0.5 to each count for smoothing.

    The differences in proportions sum to zero, so the totals cancel out of the logarithm and one aggregation suffices.
    """
    baseline, feed = (F.col(column) + F.lit(0.5) for column in _COUNT_COLUMNS)
    log_ratio = F.log(feed / baseline)
    psi = F.sum(feed * log_ratio) / F.sum(feed) - F.sum(baseline * log_ratio) / F.sum(
        baseline
    )
    return bucket_counts.groupBy("field").agg(psi.alias("stability_index"))
