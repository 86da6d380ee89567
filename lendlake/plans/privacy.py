"""Masked views, pseudonymized extracts and data subject requests."""

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.jobs import database, encryption, exports
from lendlake.jobs import privacy as jobs
from lendlake.operators import privacy
from lendlake.operators.cards.raw import with_card_fields
from lendlake.sources.card_stage import read_records
from lendlake.sources.dataset import Dataset


def pii_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the PII classification of card fields, including how much data each field exposes."""
    dataset = Dataset(spark, data_dir)
    return dataset.sandbox().publish(
        "pii_classification", privacy.classify_fields(dataset.read("card_transactions"))
    )


def card_analyst_view(
    spark: SparkSession,
    data_dir: str,
    role: str = "ANALYST_ROLE",
    view: str = "analyst_transactions",
) -> DataFrame:
    """Register and return a temp view of transactions with card numbers masked for the given role."""
    privacy.build_analyst_view(
        Dataset(spark, data_dir).read("card_transactions"), role
    ).createOrReplaceTempView(view)
    return spark.table(view)


def card_auditor_view(
    spark: SparkSession, data_dir: str, view: str = "auditor_transactions"
) -> DataFrame:
    """Register and return a temp view of transactions that excludes all card number data."""
    privacy.build_auditor_view(
        Dataset(spark, data_dir).read("card_transactions")
    ).createOrReplaceTempView(view)
    return spark.table(view)


def card_masking_policy(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = ("DATA_ENG", "AUDITOR_ROLE"),
) -> DataFrame:
    """Bind the masking policy to the card number column, and read the table once as each role."""
    warehouse = Dataset(spark, data_dir).sandbox("card_transactions")
    jobs.bind_policy(
        warehouse, "card_transactions", "card_number", policy="card_number"
    )
    role_dfs = [
        jobs.read_as(warehouse, "card_transactions", role).select(
            F.lit(role).alias("role_name"), "*"
        )
        for role in roles
    ]
    return reduce(DataFrame.unionByName, role_dfs)


def credit_pseudonymized_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish credit records for analysis, with direct identifiers removed and rare attribute values suppressed."""
    return jobs.publish_extract(
        Dataset(spark, data_dir).sandbox("credit_records"), "credit_records"
    )


def card_governed_handover(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = ("ANALYST_ROLE", "AUDITOR_ROLE"),
) -> DataFrame:
    """Share the masked card table with each role as a table copy, file export and SQL result, and audit the outputs."""
    warehouse = Dataset(spark, data_dir).sandbox("card_transactions")
    table = "card_transactions"
    jobs.bind_policy(warehouse, table, "card_number", policy="card_number")
    outputs = {}
    for index, role in enumerate(roles):
        stage = f"{warehouse.root}/handover_files_{index}"
        exports.export_cards(warehouse, stage, role=role)
        outputs[role, "files"] = with_card_fields(read_records(spark, stage))
        outputs[role, "table"] = jobs.copy_as(
            warehouse, table, f"handover_copy_{index}", role
        )
        outputs[role, "sql"] = database.run_sql(
            warehouse, f"SELECT * FROM {table}", role, f"handover_result_{index}"
        )
    return privacy.audit_shared_data(outputs)


def card_encrypt_at_rest(
    spark: SparkSession,
    data_dir: str,
    old_key: bytes = sha256(b"old").digest(),
    new_key: bytes = sha256(b"new").digest(),
) -> DataFrame:
    """Encrypt the stored card numbers, rotate the key, and decrypt them. The default keys are for demonstration."""
    warehouse = Dataset(spark, data_dir).sandbox("card_transactions")
    encryption.encrypt_cards(warehouse, old_key)
    encryption.rotate_key(warehouse, old_key, new_key)
    return encryption.read_decrypted(warehouse, new_key).withColumn(
        "card_cipher", F.lower(F.hex("card_cipher"))
    )


def privacy_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to the card and credit tables, and return a receipt for each request."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox("card_transactions", "credit_records")
    return jobs.carry_out_erasures(
        warehouse, dataset.read("privacy_requests"), "credit_records"
    )


def privacy_erasure_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find residual data covered by erasure requests in raw staging, the credit feed and the query log."""
    dataset = Dataset(spark, data_dir)
    staging = dataset.read_spread("card_staging")
    feed = dataset.read_spread("credit_feed")
    return privacy.find_erasure_residue(
        dataset.read("privacy_requests"), staging, feed, dataset.read("query_log")
    )


def privacy_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card transactions and credit records for each data subject access request."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.sandbox("card_transactions", "credit_records")
    return jobs.answer_access_requests(
        warehouse, dataset.read("privacy_requests"), "credit_records"
    )


def query_log_card_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged queries that contain a stored card number in plaintext, and return them redacted."""
    dataset = Dataset(spark, data_dir)
    return privacy.find_card_leaks(
        dataset.read("query_log"), dataset.read("card_transactions")
    )
