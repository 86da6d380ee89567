"""Data quality checks and metrics for card transactions."""

from collections.abc import Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions import card_rules as rules
from lendlake.functions.calendar import (
    MICROS_PER_HOUR,
    epoch_hour,
    floor_div,
    hour_start,
    utc_date,
    utc_hour,
)
from lendlake.functions.conversions import safe_divide
from lendlake.functions.json_values import json_object
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import first_after, with_window_measures, sum_before
from lendlake.operators.ranking import get_top_rows

SNAPSHOT_METRIC = "dq_snapshot_total"


def _get_metric_definitions(currencies: Sequence[str]) -> dict[str, tuple[str, Column]]:
    """Map each metric name to its defect count name and defect condition."""
    return {
        "completeness_transaction_id": (
            "missing_tx_id",
            rules.is_missing("transaction_id"),
        ),
        "valid_amounts": ("invalid_amounts", rules.is_invalid_amount()),
        "valid_currency": ("invalid_currency", rules.is_invalid_currency(currencies)),
    }


def _count_if_or_null(condition: Column) -> Column:
    """Count matching rows, returning null for empty input so an empty table is not reported as defect-free."""
    return F.sum(condition.cast("long"))


def find_duplicate_ids(transactions: DataFrame) -> DataFrame:
    """Return each duplicate id with its row count, ``cnt``. All null ids form one group."""
    return (
        transactions.groupBy("transaction_id")
        .agg(F.count("*").alias("cnt"))
        .filter(F.col("cnt") > 1)
    )


def get_top_duplicate_ids(transactions: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most frequently duplicated ids."""
    return get_top_rows(find_duplicate_ids(transactions), "cnt", limit)


def count_defects(transactions: DataFrame) -> DataFrame:
    """Count the rows that lack a positive amount, an id or a card number."""
    return transactions.agg(
        F.count_if(rules.is_invalid_amount()).alias("negative_amounts"),
        _count_if_or_null(rules.is_missing("transaction_id")).alias("missing_tx_id"),
        _count_if_or_null(rules.is_missing("card_number")).alias("missing_card"),
    )


def find_malformed_card_numbers(transactions: DataFrame) -> DataFrame:
    """Return each card number that is not all digits, with its row count."""
    return (
        transactions.filter(rules.is_malformed_card())
        .groupBy("card_number")
        .agg(F.count("*").alias("cnt"))
    )


def find_amount_outliers(
    transactions: DataFrame, threshold: int = rules.OUTLIER_THRESHOLD, limit: int = 50
) -> DataFrame:
    """Return the largest transactions with an amount above ``threshold``."""
    return get_top_rows(
        transactions.filter(rules.is_outlier_amount(threshold)), "amount", limit
    )


def with_failed_checks(transactions: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Add ``reasons``, the comma-separated names of the checks a row fails, or an empty string if it passes all.

    ``duplicate_ids`` is the output of ``find_duplicate_ids``.
    """
    checks = {
        "missing_id": rules.is_missing("transaction_id"),
        "duplicate_id": F.col("cnt").isNotNull(),
        "invalid_amount": rules.is_invalid_amount(),
        "outlier_amount": rules.is_outlier_amount(),
        "invalid_currency": rules.is_invalid_currency(),
        "missing_card": rules.is_missing("card_number"),
        "malformed_card": rules.is_malformed_card(),
    }
    reasons = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in checks.items()]
    )
    return lookup_join(transactions, duplicate_ids, ["transaction_id"]).select(
        *transactions.columns, reasons.alias("reasons")
    )


def compute_quality_metrics(
    transactions: DataFrame,
    now: datetime,
    currencies: Sequence[str] = rules.ALLOWED_CURRENCIES,
) -> DataFrame:
    """Compute metric history rows in a single scan: the valid row count per metric, plus the total row count."""
    metrics = _get_metric_definitions(currencies)
    total = F.col("total")
    counts = transactions.agg(
        F.count("*").alias("total"),
        *[
            _count_if_or_null(is_defect).alias(key)
            for key, is_defect in metrics.values()
        ],
    )
    metric_structs = [
        _metric_struct(
            name,
            total - F.col(key),
            json_object(total=total, **{key: F.col(key)}),
            F.lit(now),
        )
        for name, (key, _) in metrics.items()
    ]
    return counts.select(
        F.inline(F.array(*metric_structs, _snapshot_struct(total, F.lit(now))))
    )


def build_row_count_snapshot(transactions: DataFrame, now: datetime) -> DataFrame:
    """Build a single metric history row that records the table's row count."""
    return transactions.agg(
        _snapshot_struct(F.count("*"), F.lit(now)).alias("metric")
    ).select("metric.*")


def build_hourly_snapshots(transactions: DataFrame, now: datetime) -> DataFrame:
    """Backfill row count snapshots for every full hour from the first load until ``now``, using ``loaded_at``."""
    last_hour = epoch_hour(F.lit(now))
    load_hour_ceil = floor_div(
        F.unix_micros("loaded_at") + (MICROS_PER_HOUR - 1), MICROS_PER_HOUR
    )
    loads = (
        transactions.groupBy(load_hour_ceil.alias("hour"))
        .count()
        .filter(F.col("hour") <= last_hour)
    )
    loads = with_window_measures(
        loads,
        [],
        ["hour"],
        earlier=sum_before(F.col("count")),
        next=first_after(F.col("hour")),
    )
    hours_until_next_load = F.sequence("hour", F.coalesce(F.col("next") - 1, last_hour))
    hourly_totals = loads.select(
        F.explode(hours_until_next_load).alias("hour"),
        (F.col("earlier") + F.col("count")).alias("total"),
    )
    return hourly_totals.select(
        _snapshot_struct(F.col("total"), hour_start(F.col("hour"))).alias("metric")
    ).select("metric.*")


def _snapshot_struct(total: Column, recorded_at: Column) -> Column:
    return _metric_struct(
        SNAPSHOT_METRIC, total, F.parse_json(F.lit('{"note":"snapshot"}')), recorded_at
    )


def _metric_struct(
    name: str, value: Column, details: Column, recorded_at: Column
) -> Column:
    return F.struct(
        utc_date(recorded_at).alias("metric_date"),
        F.lit(name).alias("metric_name"),
        value.alias("metric_value"),
        details.alias("details"),
        recorded_at.alias("recorded_at"),
    )


def flatten_metrics(history: DataFrame) -> DataFrame:
    """Return the metric history with ``details`` as a JSON string and its counts as ``total`` and ``defects``."""

    def get_detail(key: str) -> Column:
        return F.try_variant_get("details", f"$.{key}", "bigint")

    defects = F.coalesce(
        *[
            get_detail(key)
            for key, _ in _get_metric_definitions(rules.ALLOWED_CURRENCIES).values()
        ]
    )
    return history.select(
        "metric_date",
        "metric_name",
        "metric_value",
        F.to_json("details").alias("details"),
        get_detail("total").alias("total"),
        defects.alias("defects"),
        "recorded_at",
    )


def compute_daily_alerts(
    transactions: DataFrame, baseline_days: int = 7, margin: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Compute defect rates per metric and load date, flagging those over ``margin`` above the trailing baseline."""
    metrics = _get_metric_definitions(rules.ALLOWED_CURRENCIES)
    daily_counts = (
        transactions.groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(
            F.count("*").alias("total"),
            *[
                F.count_if(is_defect).alias(name)
                for name, (_, is_defect) in metrics.items()
            ],
        )
        .unpivot(["load_date", "total"], list(metrics), "metric_name", "defects")
    )
    # Each window partition holds only one row per calendar day, regardless of table size.
    baseline_window = (
        Window.partitionBy("metric_name")
        .orderBy(F.unix_date("load_date"))
        .rangeBetween(-baseline_days, -1)
    )
    total, defects = (
        F.col(name).cast("decimal(17,0)") for name in ("total", "defects")
    )
    baseline_total, baseline_defects = (
        F.sum(name).over(baseline_window).cast("decimal(17,0)")
        for name in ("total", "defects")
    )
    # Cross-multiply because doubles cannot reliably distinguish an increase of exactly the margin from a larger one.
    exceeds_margin = (
        defects * baseline_total - baseline_defects * total
    ) * margin.denominator > total * baseline_total * margin.numerator
    return daily_counts.select(
        "load_date",
        "metric_name",
        "total",
        "defects",
        safe_divide(defects, total).alias("defect_rate"),
        safe_divide(baseline_defects, baseline_total).alias("baseline_rate"),
        F.coalesce(exceeds_margin, F.lit(False)).alias("alert"),
    )


def hourly_defects(records: DataFrame) -> DataFrame:
    """Count defects in typed records per ingestion hour. Supports batch and streaming input."""
    checks = {
        "missing_tx_id": rules.is_missing("transaction_id"),
        "missing_ts": rules.is_missing("transaction_ts"),
        "missing_card": rules.is_missing("card_number"),
        "invalid_amounts": rules.is_invalid_amount(),
        "invalid_currency": rules.is_invalid_currency(),
        "malformed_card": rules.is_malformed_card(),
    }
    return records.groupBy(utc_hour("ingested_at").alias("hour_start")).agg(
        F.count("*").alias("total"),
        *[F.count_if(is_defect).alias(name) for name, is_defect in checks.items()],
    )
