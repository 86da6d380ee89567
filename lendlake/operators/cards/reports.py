"""Reports on the analytical table."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calendar import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    floor_div,
    utc_hour,
    utc_month,
)
from lendlake.functions.card_rules import PURCHASE, REFUND, is_approved
from lendlake.functions.conversions import exact_mean
from lendlake.functions.masking import partial_mask, tokenize
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import (
    last_before,
    with_window_measures,
    sum_after,
    sum_before,
)
from lendlake.operators.ranking import get_top_rows
from lendlake.sources.parallelism import coalesce_for_sketches

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_SKETCH_PRECISION = 14


def count_rows_by_layer(**layers: DataFrame) -> DataFrame:
    """Return the row count of each named table."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("cnt"))
        for name, df in layers.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def compute_freshness(transactions: DataFrame) -> DataFrame:
    """Return the latest transaction timestamp."""
    return transactions.agg(F.max("transaction_ts").alias("latest_tx_ts"))


def get_latest_loaded(transactions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently loaded rows."""
    return get_top_rows(transactions, "loaded_at", limit)


def summarize_approvals(transactions: DataFrame) -> DataFrame:
    """Return the count and mean amount of approved, declined and undecided transactions."""
    return transactions.groupBy("approved").agg(
        F.count("*").alias("cnt"), exact_mean("amount").alias("avg_amount")
    )


def hourly_approvals(transactions: DataFrame) -> DataFrame:
    """Summarize approvals per transaction hour. Supports batch and streaming input."""
    timestamped = transactions.filter(F.col("transaction_ts").isNotNull())
    return timestamped.groupBy(
        utc_hour("transaction_ts").alias("hour_start"), "approved"
    ).agg(
        F.count("*").alias("cnt"),
        F.sum("amount").alias("total_amount"),
        exact_mean("amount").alias("avg_amount"),
    )


def _sum_amount_if(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("amount"))), F.lit(0))


def summarize_merchants_by_month(transactions: DataFrame) -> DataFrame:
    """Return transaction and card counts, approval rate and sales net of refunds per merchant, month and currency."""
    monthly_summary = transactions.groupBy(
        "merchant_id", utc_month("transaction_ts").alias("tx_month"), "currency"
    ).agg(
        F.count("*").alias("transactions"),
        F.avg(F.col("approved").cast("int")).alias("approval_rate"),
        F.count_distinct("card_number").alias("cards"),
        _sum_amount_if(is_approved(PURCHASE)).alias("purchase_amount"),
        _sum_amount_if(is_approved(REFUND)).alias("refund_amount"),
    )
    return monthly_summary.withColumn(
        "net_amount", F.col("purchase_amount") - F.col("refund_amount")
    )


def summarize_masked_spend(transactions: DataFrame) -> DataFrame:
    """Summarize spend per card, identified by token and masked number. Cards that share a mask get separate rows."""
    card_number = F.col("card_number")
    aggs = {
        "transactions": F.count("*"),
        "declined": F.count_if(~F.col("approved")),
        "merchants": F.count_distinct("merchant_id"),
        "usd_spend": _sum_amount_if(
            is_approved(PURCHASE) & (F.col("currency") == "USD")
        ),
        "last_tx_ts": F.max("transaction_ts"),
    }
    card_summary = (
        transactions.filter(card_number.isNotNull())
        .groupBy(card_number)
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )
    return card_summary.select(
        tokenize(card_number).alias("card_token"),
        partial_mask(card_number).alias("card_number_masked"),
        *aggs,
    )


def compute_load_latency(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact lag percentiles and count transactions that are future-dated or over a day late, per load month.

    Spark's exact ``percentile`` holds a month's values in one task's memory. To avoid that, this builds a histogram
    of lag in seconds and derives the percentiles from its cumulative counts.
    """
    lag, count = F.col("lag"), F.col("count")
    lag_seconds = floor_div(
        F.unix_micros("loaded_at") - F.unix_micros("transaction_ts"), MICROS_PER_SECOND
    )
    timestamped = transactions.filter(F.col("transaction_ts").isNotNull())
    histogram = timestamped.groupBy(
        utc_month("loaded_at").alias("load_month"), lag_seconds.alias("lag")
    ).count()
    histogram = with_window_measures(
        histogram,
        ["load_month"],
        ["lag"],
        transactions.count(),
        below=sum_before(count),
        above=sum_after(count),
    )
    cumulative_count = F.col("below") + count
    return histogram.groupBy("load_month").agg(
        F.sum(count).alias("transactions"),
        F.sum(F.when(lag < 0, count).otherwise(0)).alias("future_rows"),
        F.sum(
            F.when(lag > MICROS_PER_DAY // MICROS_PER_SECOND, count).otherwise(0)
        ).alias("late_rows"),
        *[
            F.min(
                F.when(
                    cumulative_count * 100
                    >= (cumulative_count + F.col("above")) * percentile,
                    lag,
                )
            ).alias(f"p{percentile}_seconds")
            for percentile in percentiles
        ],
    )


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Match each approved refund to the latest approved purchase at or before it for the same card and merchant.

    This as-of join avoids generating every purchase-refund pair by ordering both on one timeline per card and
    merchant and forward-filling the latest purchase.
    """
    partition_keys = ["card_number", "merchant_id"]
    join_keys = ["card_number", "merchant_id", "transaction_ts"]
    # Taking the minimum of this struct breaks ties by lowest id, then lowest amount, with nulls last.
    purchase = F.struct(
        F.isnull("transaction_id").alias("no_id"),
        "transaction_id",
        F.isnull("amount").alias("no_amount"),
        "amount",
        "transaction_ts",
    )
    timeline = (
        transactions.filter(is_approved(PURCHASE) | is_approved(REFUND))
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.min(F.when(is_approved(PURCHASE), purchase)).alias("own"),
            F.max(is_approved(REFUND)).alias("asked"),
        )
    )
    timeline = with_window_measures(
        timeline,
        partition_keys,
        ["transaction_ts"],
        transactions.count(),
        earlier=last_before(F.col("own")),
    )
    purchase_lookup = timeline.filter("asked").select(
        *join_keys, F.coalesce("own", "earlier").alias("purchase")
    )
    return lookup_join(
        transactions.filter(is_approved(REFUND)), purchase_lookup, join_keys
    ).select(
        F.col("transaction_id").alias("refund_id"),
        "merchant_id",
        F.col("transaction_ts").alias("refund_ts"),
        F.col("amount").alias("refund_amount"),
        F.col("purchase").isNotNull().alias("matched"),
        F.col("purchase.transaction_id").alias("purchase_id"),
        F.col("purchase.transaction_ts").alias("purchase_ts"),
        F.col("purchase.amount").alias("purchase_amount"),
    )


def estimate_active_cards(transactions: DataFrame) -> DataFrame:
    """Estimate distinct cards and merchants per month, per year and overall by merging monthly HyperLogLog sketches."""
    sketch_columns = {"cards": "card_number", "merchants": "merchant_id"}

    def build_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_PRECISION
        )

    monthly_sketches = (
        coalesce_for_sketches(transactions.filter(F.col("transaction_ts").isNotNull()))
        .groupBy(utc_month("transaction_ts").alias("month"))
        .agg(
            F.count("*").alias("transactions"),
            *[
                build_sketch(column).alias(name)
                for name, column in sketch_columns.items()
            ],
        )
    )
    year, month = F.year("month"), F.month("month")
    periods = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("transactions").alias("transactions"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ],
        )
    )


def estimate_heavy_hitter_merchants(
    transactions: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find merchants with at least ``min_share`` of the transactions in a single pass, using fixed-size sketches.

    Counts are accurate to within ``max_error`` as a fraction of the total. There are no false negatives, but
    merchants up to twice ``max_error`` below ``min_share`` may also be returned.
    """
    max_items_tracked = math.ceil(6 / max_error)
    top_k = coalesce_for_sketches(
        transactions.filter(F.col("merchant_id").isNotNull())
    ).agg(
        F.expr(
            f"approx_top_k(merchant_id, {max_items_tracked}, {max_items_tracked})"
        ).alias("frequent"),
        F.count("*").alias("total_transactions"),
    )
    estimates = top_k.select(
        F.inline("frequent").alias("merchant_id", "est_transactions"),
        "total_transactions",
    )
    return estimates.filter(
        F.col("est_transactions")
        >= F.col("total_transactions") * (min_share - max_error)
    )
