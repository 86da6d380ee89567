"""Jobs that record data quality metrics for ``card_transactions`` and quarantine invalid rows."""

from datetime import datetime

from pyspark.sql import functions as F

from lendlake.functions.calendar import resolve_utc_now
from lendlake.operators.cards import quality
from lendlake.sources.scratch import materialize
from lendlake.sources.warehouse import Warehouse


def record_metrics(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Append today's four quality metrics to ``dq_metrics``."""
    warehouse["dq_metrics"].append(
        quality.compute_quality_metrics(
            warehouse["card_transactions"].read(), resolve_utc_now(now)
        )
    )


def record_hourly_snapshots(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Append a row-count snapshot to ``dq_metrics`` for every full hour that is missing one."""
    metrics = warehouse["dq_metrics"]
    existing_df = metrics.read().filter(F.col("metric_name") == quality.SNAPSHOT_METRIC)
    snapshots_df = quality.build_hourly_snapshots(
        warehouse["card_transactions"].read(), resolve_utc_now(now)
    )
    metrics.append(snapshots_df.join(existing_df, "recorded_at", "left_anti"))


def split_off_defects(warehouse: Warehouse) -> None:
    """Write valid rows to ``card_clean`` and invalid rows, with failure reasons, to ``card_quarantine``."""
    transactions_df = warehouse["card_transactions"].read()
    # Only duplicate id detection is expensive. The row-level checks are cheaper to run twice than to cache.
    validated_df = quality.with_failed_checks(
        transactions_df, materialize(quality.find_duplicate_ids(transactions_df))
    )
    warehouse["card_quarantine"].replace(validated_df.filter(F.col("reasons") != ""))
    warehouse["card_clean"].replace(
        validated_df.filter(F.col("reasons") == "").drop("reasons")
    )
