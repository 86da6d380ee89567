"""Builders for test records and files. All card numbers, names, addresses and malformed inputs are synthetic."""

import gzip
import json
import os
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.sources.dataset import TABLES

NOW = datetime(2026, 1, 15, 3, tzinfo=UTC)
START = datetime(2026, 1, 1, tzinfo=UTC)


def at_minute(number: float) -> datetime:
    return START + timedelta(minutes=number)


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Build a DataFrame from tuples or dicts, using Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_card_json(
    transaction_id=1, amount=10, number=4000000000000002, merchant=7, **overrides
) -> str:
    transaction = {
        "id": transaction_id,
        "type": "PURCHASE",
        "amount": amount,
        "currency": "USD",
        "timestamp": "2026-01-01T00:00:00Z",
        "approved": True,
    }
    record = {
        "element": 1,
        "object": "basic-card",
        "transaction": transaction | overrides,
    }
    return json.dumps(
        record | {"card": {"number": number}, "merchant": {"id": merchant}},
        separators=(",", ":"),
    )


def write_file(
    folder: Path,
    name: str,
    content: str | bytes | list[str],
    modified_at: datetime = START,
) -> None:
    """Write a file, joining a list into a JSON array and compressing text if the name ends in .gz."""
    if isinstance(content, list):
        content = "[" + ",\n".join(content) + "]"
    if isinstance(content, str):
        content = (
            gzip.compress(content.encode())
            if name.endswith(".gz")
            else content.encode()
        )
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content)
    os.utime(folder / name, (modified_at.timestamp(), modified_at.timestamp()))


def make_staging_df(
    spark: SparkSession, *rows: tuple[str, int, str | None], first_row_id: int = 1
) -> DataFrame:
    """Build a staging DataFrame from (file, ingestion minute, JSON) tuples, with sequential row IDs."""
    rows_with_ids = [
        (row_id, file, at_minute(minute), text)
        for row_id, (file, minute, text) in enumerate(rows, first_row_id)
    ]
    return make_df(spark, TABLES["card_staging"], rows_with_ids)


def transactions(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one ``card_transactions`` row per override dict, with defaults matching ``make_card_json()``."""
    defaults = {
        "transaction_id": 1,
        "transaction_type": "PURCHASE",
        "amount": 10,
        "currency": "USD",
        "transaction_ts": START,
        "approved": True,
        "card_number": "4000000000000002",
        "merchant_id": 7,
        "source_file": "old",
        "loaded_at": START,
    }
    return make_df(
        spark,
        TABLES["card_transactions"],
        [defaults | override for override in overrides],
    )


def make_customer(**overrides) -> dict:
    address = {
        "street_address": "1 Test Lane",
        "city": "Testville",
        "state": "OR",
        "postalcode": "00501",
    }
    defaults = {
        "name": "Alex Example",
        "dob": "1990-06-15",
        "address": address
        | {key: overrides.pop(key) for key in address if key in overrides},
        "phone": "555-0100",
        "email": "alex@example.com",
        "employment_status": "Employed",
        "annual_income": 60000.5,
    }
    return defaults | overrides


def make_credit_json(without: tuple[str, ...] = (), **overrides) -> str:
    defaults = {
        "txid": "a",
        "timestamp": "2025-01-01T00:00:00",
        "credit_product": "Auto Loan",
        "loan_amount": 1000,
        "interest_rate": 6,
        "tenor_months": 12,
        "payment_status": "On Time",
        "days_past_due": 0,
        "last_payment_date": "2024-12-01",
        "monthly_transactions": 10,
        "avg_transaction_amount": 20,
        "common_category": "Travel",
        "customer": make_customer(),
    }
    return json.dumps(
        {
            key: value
            for key, value in (defaults | overrides).items()
            if key not in without
        }
    )


def make_feed_df(spark: SparkSession, *lines: str | tuple[str, str]) -> DataFrame:
    """Build a ``credit_feed`` DataFrame from strings or (file, text) tuples, numbering the lines from 1."""
    file_lines = [
        line if isinstance(line, tuple) else ("feed.json", line) for line in lines
    ]
    return make_df(
        spark,
        TABLES["credit_feed"],
        [(number, *line) for number, line in enumerate(file_lines, 1)],
    )


def credit_records(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one ``credit_records`` row per override dict. Keys that are not columns override customer fields."""
    defaults = {
        "txid": "a",
        "record_ts": datetime(2025, 1, 1),
        "credit_product": "Auto Loan",
        "loan_amount": Decimal(1000),
        "interest_rate": Decimal(6),
        "tenor_months": 12,
        "payment_status": "On Time",
        "days_past_due": 0,
        "last_payment_date": date(2024, 12, 1),
        "monthly_transactions": 10,
        "avg_transaction_amount": Decimal(20),
        "common_category": "Travel",
    }
    customers = [
        make_customer(
            **{key: value for key, value in override.items() if key not in defaults}
        )
        for override in overrides
    ]
    rows = [
        defaults | {"customer_json": json.dumps(customer)} | override
        for customer, override in zip(customers, overrides)
    ]
    return make_df(spark, TABLES["credit_records"], rows)
