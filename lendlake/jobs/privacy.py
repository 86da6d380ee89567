"""Jobs that protect personal data: masking policies, extracts, and data subject access and erasure requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calendar import utc_date
from lendlake.functions.masking import mask_card_number
from lendlake.operators import privacy
from lendlake.operators.credit.customers import with_email
from lendlake.operators.joins import semi_join, anti_join
from lendlake.sources.parallelism import repartition_small_table
from lendlake.sources.scratch import materialized, persisted
from lendlake.sources.table import Table
from lendlake.sources.warehouse import Warehouse

# Masking policies that can be bound to columns, keyed by name.
POLICIES: dict[str, privacy.MaskingPolicy] = {"card_number": mask_card_number}

_POLICY_BINDING_PREFIX = "masking_policy."


def bind_policy(warehouse: Warehouse, table: str, column: str, policy: str) -> None:
    """Record a column's masking policy as a table property for ``read_as`` to apply. Stored values are unchanged."""
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}; choose from {sorted(POLICIES)}")
    if column not in warehouse[table].read().columns:
        raise ValueError(f"{table} has no column {column!r}")
    warehouse[table].set_property(_POLICY_BINDING_PREFIX + column, policy)


def read_as(warehouse: Warehouse, table: str, role: str | None = None) -> DataFrame:
    """Read a table with its masking policies applied. Without a role, every column with a policy is masked.

    Direct access to the table's files must be restricted at the file system level.
    """
    bindings = {
        key: name
        for key, name in warehouse[table].properties.items()
        if key.startswith(_POLICY_BINDING_PREFIX)
    }
    policies = {
        key.removeprefix(_POLICY_BINDING_PREFIX): POLICIES[name]
        for key, name in bindings.items()
    }
    return privacy.apply_masking(warehouse[table].read(), policies, role)


def copy_as(
    warehouse: Warehouse, table: str, copy: str, role: str | None = None
) -> DataFrame:
    """Publish a shareable copy of a table, masked for ``role``, under the name ``copy``."""
    if copy == table:
        raise ValueError("the copy would replace the stored values")
    return warehouse.publish(copy, read_as(warehouse, table, role))


def publish_extract(
    warehouse: Warehouse,
    credit_table: str = "credit_lenient",
    smallest_group: int = privacy.MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish credit records as ``credit_extract``, without direct identifiers or rare quasi-identifier values."""
    with persisted(
        privacy.pseudonymize(repartition_small_table(warehouse[credit_table].read()))
    ) as pseudonymized_df:
        return warehouse.publish(
            "credit_extract",
            privacy.suppress_small_groups(pseudonymized_df, smallest_group),
        )


def answer_access_requests(
    warehouse: Warehouse, requests: DataFrame, credit_table: str = "credit_lenient"
) -> DataFrame:
    """Publish each requester's full records to ``access_cards`` and ``access_credit``, and return a summary.

    Files are sorted by ``request_id`` to enable data skipping when looking up a single request.
    """
    access_requests_df = privacy.get_requests_by_type(requests, "ACCESS")

    def publish_matching_rows(
        table_name: str, df: DataFrame, join_key: str
    ) -> DataFrame:
        return warehouse.publish(
            table_name,
            privacy.match_rows_to_requests(
                df, access_requests_df, join_key
            ).sortWithinPartitions("request_id"),
        )

    cards_df = publish_matching_rows(
        "access_cards", warehouse["card_transactions"].read(), "card_number"
    )
    credit_df = publish_matching_rows(
        "access_credit",
        with_email(repartition_small_table(warehouse[credit_table].read())),
        "email",
    )
    card_summary_df = cards_df.select(
        "request_id",
        F.lit("card_transactions").alias("source_table"),
        F.col("transaction_id").cast("string").alias("record_id"),
        utc_date("transaction_ts").alias("record_date"),
        F.col("amount").try_cast("decimal(38,2)").alias("amount"),
    )
    credit_summary_df = credit_df.select(
        "request_id", F.lit(credit_table), "txid", F.to_date("record_ts"), "loan_amount"
    )
    return card_summary_df.union(credit_summary_df)


def carry_out_erasures(
    warehouse: Warehouse, requests: DataFrame, credit_table: str = "credit_lenient"
) -> DataFrame:
    """Delete the card and credit rows for every erasure request without a receipt, and return all receipts.

    Match counts are recorded in ``erasure_matches`` before any rows are deleted, so retrying a run that failed
    between the two deletes produces the same ``erasure_receipts``. Neither audit table contains personal identifiers.
    """
    cards = warehouse["card_transactions"]
    credit = warehouse[credit_table]
    matches = warehouse["erasure_matches"]
    receipts = warehouse["erasure_receipts"]

    def exclude_recorded_requests(table: Table, df: DataFrame) -> DataFrame:
        return df.join(table.read(), "request_id", "left_anti") if table.version else df

    with materialized(
        exclude_recorded_requests(
            receipts, privacy.get_requests_by_type(requests, "ERASURE")
        )
    ) as pending_df:
        card_numbers_df = cards.read().select("card_number")
        emails_df = with_email(repartition_small_table(credit.read())).select("email")
        matches.append(
            privacy.count_request_matches(
                exclude_recorded_requests(matches, pending_df),
                card_rows=card_numbers_df,
                credit_rows=emails_df,
            )
        )
        cards.rewrite(
            lambda df: semi_join(df, pending_df, "card_number"),
            lambda df: anti_join(df, pending_df, "card_number"),
        )
        credit.rewrite(
            lambda df: semi_join(with_email(df), pending_df, "email"),
            lambda df: anti_join(with_email(df), pending_df, "email"),
        )
        cards.purge()
        credit.purge()
        remaining_counts = {
            "card_rows_left": cards.read().count(),
            "credit_rows_left": credit.read().count(),
        }
        completed_df = matches.read().join(pending_df, "request_id", "left_semi")
        receipts.append(
            completed_df.withColumns(
                {
                    name: F.lit(count).cast("long")
                    for name, count in remaining_counts.items()
                }
            )
        )
    return receipts.read()
