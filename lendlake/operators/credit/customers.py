"""Customer-level transformations of credit records. There is no customer ID, so email is used as the key."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions import credit_rules as rules
from lendlake.functions.conversions import exact_mean, safe_divide
from lendlake.functions.json_values import json_null_to_sql_null
from lendlake.operators.graphs import connected_components
from lendlake.operators.joins import lookup_join
from lendlake.operators.ordered import last_before, with_window_measures
from lendlake.operators.ranking import numbered, get_top_per_key
from lendlake.operators.records import with_fields, with_lenient_json
from lendlake.schemas import CREDIT_COLUMNS, CUSTOMER_FIELDS
from lendlake.sources.scratch import materialize


def with_customer(records: DataFrame) -> DataFrame:
    """Parse ``customer_json`` into a ``customer`` column unless one already exists. Malformed JSON becomes null."""
    if "customer" in records.columns:
        return records
    parsed = with_lenient_json(records, "customer", F.col("customer_json"))
    return parsed.withColumn("customer", json_null_to_sql_null(F.col("customer")))


def with_customer_fields(records: DataFrame, *field_names: str) -> DataFrame:
    """Add the given customer fields as typed columns. Defaults to all fields."""
    source_column = "customer" if "customer" in records.columns else "customer_json"
    fields = [
        field
        for field in CUSTOMER_FIELDS
        if not field_names or field.column in field_names
    ]
    typed = with_fields(
        records, source_column, CUSTOMER_FIELDS, fields, last_key_wins=True
    )
    return typed.select(*records.columns, *[field.column for field in fields])


def with_email(records: DataFrame, *field_names: str) -> DataFrame:
    """Add the customer's normalized ``email`` (nullable) and any additional requested fields."""
    return with_customer_fields(records, "email", *field_names).withColumn(
        "email", rules.normalize_email("email")
    )


def filter_with_email(records: DataFrame, *field_names: str) -> DataFrame:
    """Apply ``with_email`` and drop records with a null email."""
    return with_email(records, *field_names).filter(F.col("email").isNotNull())


def serialize_customer(records: DataFrame) -> DataFrame:
    """Return credit records with ``customer_json`` and ``customer_city``, for clients without variant support."""
    with_city = with_customer_fields(with_customer(records), "city")
    customer_columns = [
        F.to_json("customer").alias("customer_json"),
        F.col("city").alias("customer_city"),
    ]
    return with_city.select(*CREDIT_COLUMNS[:-1], *customer_columns)


def flatten_customers(records: DataFrame) -> DataFrame:
    """Return each record's ``txid`` and ``record_ts`` with all customer fields as top-level columns."""
    return with_customer_fields(records).select(
        "txid", "record_ts", *[field.column for field in CUSTOMER_FIELDS]
    )


def summarize_customer_segments(records: DataFrame, as_of_date: date) -> DataFrame:
    """Compute record counts and average monthly spend by age band, income band and employment status."""
    customers = with_customer_fields(
        records, "dob", "annual_income", "employment_status"
    )
    return customers.groupBy(
        rules.assign_band(
            rules.age_on(as_of_date, F.col("dob")), rules.AGE_BANDS
        ).alias("age_band"),
        rules.assign_band(F.col("annual_income"), rules.INCOME_BANDS).alias(
            "income_band"
        ),
        "employment_status",
    ).agg(
        F.count("*").alias("records"),
        exact_mean(rules.monthly_spend()).alias("avg_monthly_spend"),
    )


def compute_repayment_kpis(loans: DataFrame) -> DataFrame:
    """Compute spending and repayment KPIs per customer, ranked for collections by days past due, then exposure."""
    customer_kpis = (
        filter_with_email(loans)
        .groupBy("email")
        .agg(
            F.count("*").alias("loans"),
            F.sum("loan_amount").cast("decimal(38,2)").alias("exposure"),
            F.max("days_past_due").alias("worst_days_past_due"),
            safe_divide(F.count_if(rules.is_delinquent()), F.count("*")).alias(
                "delinquent_share"
            ),
            F.max("last_payment_date").alias("last_payment_date"),
            exact_mean(rules.monthly_spend()).alias("avg_monthly_spend"),
        )
    )
    # Bitwise NOT reverses the sort order; negation would overflow on the minimum integer.
    sort_keys = [F.bitwise_not("worst_days_past_due"), -F.col("exposure"), "email"]
    return numbered(customer_kpis, "collections_rank", sort_keys, loans.count())


def build_collections_queue(records: DataFrame, places: int = 100) -> DataFrame:
    """Return the top ``places`` customers in each state by delinquent exposure."""
    delinquent = records.filter(rules.is_delinquent() & (F.col("loan_amount") > 0))
    aggregations = {
        "delinquent_loans": F.count("*"),
        "delinquent_exposure": F.sum("loan_amount").cast("decimal(38,2)"),
        "worst_days_past_due": F.max("days_past_due"),
    }
    customers = filter_with_email(delinquent, "state").groupBy("state", "email")
    customers = customers.agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    queue = get_top_per_key(
        customers, ["state"], [F.desc("delinquent_exposure"), F.asc("email")], places
    )
    return queue.select("state", "place", "email", *aggregations)


def count_status_transitions(records: DataFrame) -> DataFrame:
    """Count payment status transitions between each customer's consecutive records.

    A customer's records with the same timestamp are deduplicated, keeping the most severe status.
    """
    statuses = F.lit(list(rules.STATUSES))
    valid_records = records.filter(
        F.col("record_ts").isNotNull() & F.col("payment_status").isin(*rules.STATUSES)
    )
    observations = (
        filter_with_email(valid_records)
        .groupBy("email", "record_ts")
        .agg(
            F.max(
                F.array_position(statuses, F.col("payment_status")).cast("int")
            ).alias("severity")
        )
    )
    transitions = with_window_measures(
        observations,
        ["email"],
        ["record_ts"],
        records.count(),
        earlier=last_before(F.col("severity")),
    )
    counts = (
        transitions.filter(F.col("earlier").isNotNull())
        .groupBy("earlier", "severity")
        .count()
    )
    return counts.select(
        F.element_at(statuses, F.col("earlier")).alias("from_status"),
        F.element_at(statuses, F.col("severity")).alias("to_status"),
        F.col("count").alias("transitions"),
        safe_divide(
            F.col("count"), F.sum("count").over(Window.partitionBy("earlier"))
        ).alias("share"),
    )


def compute_repayment_state(records: DataFrame) -> DataFrame:
    """Compute each customer's counts and latest status from a batch or stream, regardless of arrival order."""
    record_age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("record_ts")
    # The minimum struct is the latest record, with ties broken by ascending txid and status, nulls last.
    sort_key = F.struct(
        record_age.alias("age"),
        F.isnull("txid").alias("no_txid"),
        "txid",
        F.isnull("payment_status").alias("no_status"),
        "payment_status",
        "record_ts",
    )
    latest = F.min(sort_key)
    return (
        filter_with_email(records.filter(F.col("record_ts").isNotNull()))
        .groupBy("email")
        .agg(
            F.count("*").alias("records"),
            F.count_if(rules.is_delinquent()).alias("delinquent_records"),
            F.max("days_past_due").alias("worst_days_past_due"),
            latest["record_ts"].alias("latest_ts"),
            latest["txid"].alias("latest_txid"),
            latest["payment_status"].alias("latest_status"),
        )
    )


def resolve_customer_identity(records: DataFrame) -> DataFrame:
    """Assign each email a customer key: the minimum email connected to it through shared phone numbers.

    Each email is linked only to the minimum email of each of its phone numbers, so the edge count stays linear
    rather than quadratic when thousands of emails share a number.
    """
    contacts = materialize(
        filter_with_email(records, "phone")
        .groupBy("email", rules.normalize_phone("phone").alias("phone"))
        .count()
    )
    phone_contacts = contacts.filter(F.col("phone").isNotNull())
    min_email_per_phone = phone_contacts.groupBy("phone").agg(
        F.min("email").alias("other")
    )
    edges = lookup_join(phone_contacts, min_email_per_phone, ["phone"]).select(
        F.col("email").alias("node"), "other"
    )
    resolved = (
        contacts.groupBy("email")
        .agg(F.sum("count").alias("records"))
        .join(
            connected_components(edges).withColumnRenamed("node", "email"),
            "email",
            "left",
        )
        .select(
            "email", F.coalesce("smallest", "email").alias("customer_key"), "records"
        )
    )
    group_totals = resolved.groupBy("customer_key").agg(
        F.count("*").alias("group_emails"), F.sum("records").alias("group_records")
    )
    return lookup_join(resolved, group_totals, ["customer_key"]).select(
        "email", *group_totals.columns
    )
