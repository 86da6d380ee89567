"""Pipelines from the raw credit feed to reporting tables. A rerun overwrites all of a pipeline's outputs."""

from pyspark.sql import DataFrame

from lendlake.operators.credit import validation
from lendlake.operators.credit.customers import compute_repayment_kpis
from lendlake.operators.credit.drift import compute_population_drift
from lendlake.operators.credit.portfolio import latest_reports, portfolio_monitor
from lendlake.schemas import CREDIT_COLUMNS
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.scratch import persisted
from lendlake.sources.warehouse import Warehouse


def land_and_clean(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load numbered feed lines into ``feed_landing`` and return ``loans``, the latest valid report per loan.

    Lines that fail strict schema validation are written to ``feed_quarantine``.
    """
    landing_table = warehouse["feed_landing"]
    loans_table = warehouse["loans"]
    landing_table.replace(lines)
    with persisted(
        validation.validate_lines(repartition_small_table(landing_table.read()))
    ) as validated_df:
        warehouse["feed_quarantine"].replace(
            validation.get_rejected_records(validated_df)
        )
        loans_table.replace(
            latest_reports(validation.get_valid_records(validated_df)).select(
                *CREDIT_COLUMNS
            )
        )
    return loans_table.read()


def publish_portfolio_monitor(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Ingest and clean the feed, then publish rate, status mix and delinquency per product as ``portfolio_monitor``."""
    return warehouse.publish(
        "portfolio_monitor", portfolio_monitor(land_and_clean(warehouse, lines))
    )


def publish_repayment_kpis(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Ingest and clean the feed, then publish each customer's KPIs and collections rank as ``repayment_kpis``."""
    return warehouse.publish(
        "repayment_kpis", compute_repayment_kpis(land_and_clean(warehouse, lines))
    )


def publish_population_shift(
    warehouse: Warehouse, lines: DataFrame, credit_table: str = "credit_lenient"
) -> DataFrame:
    """Compute per-field drift between the feed and the loaded portfolio, and publish it as ``population_shift``.

    Lines that fail lenient schema validation are written to ``population_shift_quarantine``.
    """
    with persisted(
        validation.validate_lines(lines, strict=False).drop("customer")
    ) as validated_df:
        warehouse["population_shift_quarantine"].replace(
            validation.get_rejected_records(validated_df)
        )
        drift_df = compute_population_drift(
            warehouse[credit_table].read(), validation.get_valid_records(validated_df)
        )
        return warehouse.publish("population_shift", drift_df)
