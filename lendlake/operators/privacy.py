"""Masked views, anonymisation, retention, and record matching for data subject requests."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.calendar import subtract_years
from lendlake.functions.credit_rules import normalize_email
from lendlake.functions.masking import (
    AUDITOR_MASK,
    FULL_MASK,
    is_token,
    mask_card_number,
    tokenize,
)
from lendlake.operators.cards.raw import to_typed_records
from lendlake.operators.credit.customers import with_email
from lendlake.operators.credit.validation import validate_lines
from lendlake.operators.joins import lookup_join, intersect_keys
from lendlake.schemas import PAYLOAD_COLUMNS

# A masking policy takes a column and a role and returns the column masked for that role.
MaskingPolicy = Callable[[Column, str | None], Column]

RETENTION_YEARS = 3
MIN_GROUP_SIZE = 5

# The sensitive fields of a card transaction: sensitivity, reason and recommended action.
SENSITIVE_FIELDS = {
    "card_number": (
        "HIGH",
        "Can be used to pay; points to one holder",
        "Mask on read, hash at rest, limit readers",
    ),
    "transaction_id": (
        "MEDIUM",
        "Leads to a person only through other systems",
        "Replace by a token before sharing",
    ),
    "merchant_id": ("LOW", "Names a business, not a person", "Grant by role"),
}

_CARD_NUMBER_PATTERN = "(?<![0-9])[0-9]{13,19}(?![0-9])"
_QUASI_IDENTIFIERS = ("birth_decade", "state", "employment_status")
_LOAN_COLUMNS = ("credit_product", "loan_amount", "payment_status", "days_past_due")


def apply_masking(
    df: DataFrame, policies: Mapping[str, MaskingPolicy], role: str | None
) -> DataFrame:
    """Apply the masking policies for a role. Columns keep their names, so later filters see only masked values."""
    return df.withColumns(
        {column: policy(F.col(column), role) for column, policy in policies.items()}
    )


def build_analyst_view(transactions: DataFrame, role: str | None) -> DataFrame:
    """Return transactions with the card number masked according to the reader's role."""
    return _build_masked_view(
        transactions, mask_card_number(F.col("card_number"), role)
    )


def build_auditor_view(transactions: DataFrame) -> DataFrame:
    """Return transactions with a constant mask in place of the card number, which is never read."""
    return _build_masked_view(transactions, F.lit(AUDITOR_MASK))


def _build_masked_view(transactions: DataFrame, masked: Column) -> DataFrame:
    columns = [
        masked.alias("card_number_masked") if column == "card_number" else column
        for column in PAYLOAD_COLUMNS
    ]
    return transactions.select(*columns, "source_file")


def audit_shared_data(shared_dfs: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Count transactions and sum amounts by role, route and card number as exposed to that role."""
    labelled_dfs = (
        df.select(
            F.lit(role).alias("role_name"),
            F.lit(route).alias("route"),
            "card_number",
            "amount",
        )
        for (role, route), df in shared_dfs.items()
    )
    grouped = reduce(DataFrame.unionByName, labelled_dfs).groupBy(
        "role_name", "route", "card_number"
    )
    return grouped.agg(
        F.count("*").alias("transactions"), F.sum("amount").alias("amount_sum")
    )


def is_expired(now: datetime, years: int = RETENTION_YEARS) -> Column:
    """Return whether a transaction is older than the retention period. Rows with a null timestamp never expire."""
    timestamp = F.col("transaction_ts")
    return timestamp.isNotNull() & (timestamp < F.lit(subtract_years(now, years)))


def needs_hashing(skip_hashed: bool) -> Column:
    """Return whether the card number is non-null and, with ``skip_hashed``, not already hashed."""
    card = F.col("card_number")
    return card.isNotNull() & ~is_token(card) if skip_hashed else card.isNotNull()


def hash_cards(transactions: DataFrame, skip_hashed: bool = False) -> DataFrame:
    """Replace card numbers with their hashes. Idempotent only with ``skip_hashed``."""
    hashed = F.when(needs_hashing(skip_hashed), tokenize("card_number")).otherwise(
        F.col("card_number")
    )
    return transactions.withColumn("card_number", hashed)


def classify_fields(transactions: DataFrame) -> DataFrame:
    """Return the catalogue of sensitive fields, with non-null and distinct counts for each."""
    entries = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.lit(sensitivity).alias("sensitivity"),
            F.lit(reason).alias("reason"),
            F.lit(action).alias("recommended_action"),
            F.count(field).alias("filled_rows"),
            F.count_distinct(field).alias("distinct_values"),
        )
        for field, (sensitivity, reason, action) in SENSITIVE_FIELDS.items()
    ]
    return transactions.agg(F.array(*entries).alias("entries")).select(
        F.inline("entries")
    )


def pseudonymize(records: DataFrame) -> DataFrame:
    """Reduce credit records to a customer token, generalised quasi-identifiers (``traits``) and the loan columns."""
    customers = with_email(records, "dob", "state", "employment_status")
    customers = customers.withColumn(
        "birth_decade", F.year("dob") - F.pmod(F.year("dob"), F.lit(10))
    )
    quasi_identifiers = F.struct(*_QUASI_IDENTIFIERS).alias("traits")
    return customers.select(
        tokenize("email").alias("customer_token"), quasi_identifiers, *_LOAN_COLUMNS
    )


def suppress_small_groups(
    pseudonymized: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Null out quasi-identifiers shared by fewer than ``min_group_size`` customers, to limit re-identification."""
    is_small_group = F.count_distinct("customer_token") < min_group_size
    groups = pseudonymized.groupBy("traits").agg(is_small_group.alias("suppressed"))
    masked = [
        F.when(~F.col("suppressed"), F.col("traits")[name]).alias(name)
        for name in _QUASI_IDENTIFIERS
    ]
    return lookup_join(pseudonymized, groups, ["traits"]).select(
        "customer_token", *masked, "suppressed", *_LOAN_COLUMNS
    )


def get_requests_by_type(requests: DataFrame, request_type: str) -> DataFrame:
    """Return the distinct requests of a type, with identifiers normalised for matching or set to null."""
    card = F.nullif("card_number", F.lit("")).alias("card_number")
    filtered_df = requests.filter(F.col("request_type") == request_type)
    return filtered_df.select(
        "request_id", card, normalize_email("email").alias("email")
    ).distinct()


def count_request_matches(
    requests: DataFrame, **identifier_dfs: DataFrame
) -> DataFrame:
    """Count each request's matches in each named DataFrame, whose only column is ``card_number`` or ``email``.

    Rows are aggregated per identifier before joining, so the join never fans out.
    """
    result_df = requests
    for name, df in identifier_dfs.items():
        (key,) = df.columns
        counts = (
            df.groupBy(key)
            .agg(F.count("*").alias(name))
            .join(requests.select(key).distinct(), key, "left_semi")
        )
        result_df = lookup_join(result_df, counts, [key])
    return result_df.select("request_id", *identifier_dfs).fillna(0)


def find_erasure_residue(
    requests: DataFrame, staging: DataFrame, feed: DataFrame, query_log: DataFrame
) -> DataFrame:
    """For each erasure request, count the raw records and logged statements that still contain one of its identifiers.

    An erasure clears the typed tables only. Records with malformed JSON cannot be attributed to a data subject.
    """
    return count_request_matches(
        get_requests_by_type(requests, "ERASURE"),
        staging_rows=to_typed_records(staging).select("card_number"),
        feed_lines=with_email(validate_lines(feed, strict=False)).select("email"),
        logged_statements=query_log.select(
            F.explode(_extract_card_number_candidates()).alias("card_number")
        ),
    )


def _extract_card_number_candidates() -> Column:
    return F.array_distinct(
        F.regexp_extract_all("query_text", F.lit(_CARD_NUMBER_PATTERN), 0)
    )


def match_rows_to_requests(
    df: DataFrame, requests: DataFrame, join_key: str
) -> DataFrame:
    """Return the rows that match a request on ``join_key``, tagged with its ``request_id``."""
    return df.join(requests.select("request_id", join_key), join_key).select(
        "request_id", *df.columns
    )


def find_card_leaks(query_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the logged statements that contain a stored card number in plaintext, with those numbers redacted."""
    flagged_queries = query_log.filter(F.col("query_text").rlike(_CARD_NUMBER_PATTERN))
    candidates = flagged_queries.select(
        "query_id", F.explode(_extract_card_number_candidates()).alias("card_number")
    )
    matches = lookup_join(
        candidates,
        intersect_keys(transactions, candidates, "card_number"),
        ["card_number"],
        "left_semi",
    )
    # collect_list is safe here: each list is bounded by the length of its statement.
    leaks = matches.groupBy("query_id").agg(
        F.collect_list("card_number").alias("leaks")
    )
    segments = F.regexp_extract_all("query_text", F.lit("[0-9]++|[^0-9]++"), 0)
    redacted = F.transform(
        segments, lambda x: F.when(F.array_contains("leaks", x), FULL_MASK).otherwise(x)
    )
    return flagged_queries.join(leaks, "query_id").select(
        "query_id",
        "role_name",
        "start_time",
        F.size("leaks").cast("long").alias("leaked_cards"),
        F.array_join(redacted, "").alias("redacted_text"),
    )
