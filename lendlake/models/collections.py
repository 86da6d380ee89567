"""Recommend a collections action for each delinquent customer and rank customers by priority."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions import credit_rules as rules
from lendlake.operators.credit.customers import with_email
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import first_after, with_window_measures
from lendlake.operators.ranking import (
    desc_with_tiebreakers,
    numbered,
    deduplicate_by_key,
)
from lendlake.sources.scratch import materialize


@dataclass(frozen=True)
class CollectionAction:
    """A collections action with its cost and its recovery rates on debt that would not self-cure."""

    name: str
    cost: float
    share_if_late: float
    share_if_default: float
    min_days_past_due: int = 0
    needs_phone: bool = False
    needs_income: bool = False


# Planning assumptions, net of fees. Credit records have no action history, so replace these with your own figures.
ACTIONS = (
    CollectionAction("wait", 0, 0.0, 0.0),
    CollectionAction("email_reminder", 2, 0.03, 0.01),
    CollectionAction("phone_call", 40, 0.08, 0.03, needs_phone=True),
    CollectionAction("payment_plan", 350, 0.20, 0.14, needs_income=True),
    CollectionAction("collection_agency", 500, 0.06, 0.12, min_days_past_due=61),
    CollectionAction(
        "legal_action", 4_000, 0.0, 0.22, min_days_past_due=91, needs_income=True
    ),
)

# Maximum debt a customer can be expected to repay over time, as a multiple of annual income.
_MAX_DEBT_TO_INCOME = 2
_DELINQUENCY_STAGE_COLUMNS = ("in_default", "dpd_band")


def recommend_collection_actions(
    records: DataFrame, actions: Sequence[CollectionAction] = ACTIONS
) -> DataFrame:
    """Return the action with the highest expected net recovery for each delinquent customer.

    A customer is delinquent if the latest report of any of their loans is. The self-cure probability is estimated
    from past customers at the same delinquency stage. An action recovers a share of the debt not expected to
    self-cure; ``priority`` ranks customers by that recovery minus the action's cost.
    """
    reports = materialize(
        with_email(records, "phone", "annual_income").select(
            "txid",
            "record_ts",
            "email",
            "payment_status",
            "days_past_due",
            "loan_amount",
            "annual_income",
            rules.normalize_phone("phone").isNotNull().alias("has_phone"),
        )
    )
    debtors = lookup_join(
        _get_delinquent_customers(reports),
        _compute_cure_rates(reports),
        _DELINQUENCY_STAGE_COLUMNS,
    ).fillna(0.5, ["cure_probability"])
    best_action = F.array_max(
        F.array(*[_expected_recovery(action) for action in actions])
    )
    recommendations = debtors.withColumn("best", best_action).select(
        "email",
        "delinquent_loans",
        "delinquent_exposure",
        "worst_days_past_due",
        "in_default",
        "cure_probability",
        "best.action",
        "best.action_cost",
        "best.expected_net_recovery",
    )
    return numbered(
        recommendations,
        "priority",
        [-F.col("expected_net_recovery"), "email"],
        reports.count(),
    )


def _delinquency_stage_aggs(days_past_due: Column) -> list[Column]:
    """Return aggregate expressions for the delinquency stage of a group of reports."""
    in_default = F.max(F.col("payment_status") == rules.DEFAULT)
    return [
        in_default.alias("in_default"),
        rules.assign_band(days_past_due, rules.PAST_DUE_BANDS).alias("dpd_band"),
    ]


def _get_delinquent_customers(reports: DataFrame) -> DataFrame:
    latest_reports = deduplicate_by_key(
        reports, "txid", desc_with_tiebreakers("record_ts", reports.columns)
    )
    delinquent_loans = latest_reports.filter(
        F.col("email").isNotNull() & rules.is_delinquent()
    )
    timestamped_income = F.when(
        F.col("annual_income").isNotNull(), F.struct("record_ts", "annual_income")
    )
    return delinquent_loans.groupBy("email").agg(
        F.count("*").alias("delinquent_loans"),
        F.sum(F.greatest("loan_amount", F.lit(0)))
        .cast("decimal(38,2)")
        .alias("delinquent_exposure"),
        F.max("days_past_due").alias("worst_days_past_due"),
        *_delinquency_stage_aggs(F.max("days_past_due")),
        F.max(timestamped_income)["annual_income"].alias("annual_income"),
        F.max("has_phone").alias("has_phone"),
    )


def _compute_cure_rates(reports: DataFrame) -> DataFrame:
    """Compute the smoothed share of customers whose next report was on time, per delinquency stage."""
    valid_reports = reports.dropna(subset=["email", "record_ts"]).filter(
        F.col("payment_status").isin(*rules.STATUSES)
    )
    snapshots = valid_reports.groupBy("email", "record_ts").agg(
        F.max(rules.is_delinquent()).alias("delinquent"),
        *_delinquency_stage_aggs(F.max("days_past_due")),
    )
    transitions = with_window_measures(
        snapshots,
        ["email"],
        ["record_ts"],
        reports.count(),
        cured=first_after(~F.col("delinquent")),
    )
    cure_rate = (F.count_if("cured") + 1) / (F.count("cured") + 2)
    return (
        transitions.filter("delinquent")
        .groupBy(*_DELINQUENCY_STAGE_COLUMNS)
        .agg(cure_rate.alias("cure_probability"))
    )


def _expected_recovery(action: CollectionAction) -> Column:
    """Return a struct of the action's expected net recovery, name and cost, or null if the customer is ineligible."""
    debt = F.col("delinquent_exposure").cast("double")
    if action.needs_income:
        debt = F.least(
            debt,
            F.greatest("annual_income", F.lit(0)).cast("double") * _MAX_DEBT_TO_INCOME,
        )
    recovery_rate = F.when(F.col("in_default"), action.share_if_default).otherwise(
        action.share_if_late
    )
    net_recovery = F.round(
        debt * (1 - F.col("cure_probability")) * recovery_rate - action.cost, 2
    )
    meets_min_dpd = (
        F.greatest("worst_days_past_due", F.lit(0)) >= action.min_days_past_due
    )
    outcome = F.struct(
        net_recovery.alias("expected_net_recovery"),
        F.lit(action.name).alias("action"),
        F.lit(float(action.cost)).alias("action_cost"),
    )
    return F.when(
        meets_min_dpd & (F.col("has_phone") | F.lit(not action.needs_phone)), outcome
    )
