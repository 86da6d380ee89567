"""Card and credit record formats, and the schemas of the stored tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)


@dataclass(frozen=True)
class Field:
    """Mapping from a JSON path to a table column. Fields are listed in the order that producers use."""

    path: str
    column: str
    data_type: DataType
    max_length: int | None = None
    required: bool = False

    @property
    def is_json(self) -> bool:
        """Whether the value is stored as queryable JSON (VARIANT) instead of being cast to a scalar type."""
        return isinstance(self.data_type, VariantType)


# Source format of a card record. Amounts arrive with cents and are stored in whole units.
CARD_FIELDS = (
    Field("element", "element", LongType()),
    Field("object", "object_type", StringType()),
    Field("transaction.id", "transaction_id", LongType()),
    Field("transaction.type", "transaction_type", StringType()),
    Field("transaction.amount", "amount", DecimalType(38, 0)),
    Field("transaction.currency", "currency", StringType()),
    Field("transaction.timestamp", "transaction_ts", TimestampType()),
    Field("transaction.approved", "approved", BooleanType()),
    Field("card.number", "card_number", StringType()),
    Field("merchant.id", "merchant_id", LongType()),
)
CARD_OBJECT_TYPE = "basic-card"
PAYLOAD_FIELDS = CARD_FIELDS[2:]
PAYLOAD_COLUMNS = tuple(field.column for field in PAYLOAD_FIELDS)

# The customer object nested in a credit record.
CUSTOMER_FIELDS = (
    Field("name", "name", StringType()),
    Field("dob", "dob", DateType()),
    Field("address.street_address", "street_address", StringType()),
    Field("address.city", "city", StringType()),
    Field("address.state", "state", StringType()),
    Field("address.postalcode", "postalcode", StringType()),
    Field("phone", "phone", StringType()),
    Field("email", "email", StringType()),
    Field("employment_status", "employment_status", StringType()),
    Field("annual_income", "annual_income", DecimalType(18, 2)),
)

# A credit record is a single report on a loan. Required fields are enforced only for the strict table.
CREDIT_FIELDS = (
    Field("txid", "txid", StringType(), max_length=255, required=True),
    Field("timestamp", "record_ts", TimestampNTZType(), required=True),
    Field(
        "credit_product", "credit_product", StringType(), max_length=100, required=True
    ),
    Field("loan_amount", "loan_amount", DecimalType(18, 2), required=True),
    Field("interest_rate", "interest_rate", DecimalType(5, 2), required=True),
    Field("tenor_months", "tenor_months", LongType(), required=True),
    Field(
        "payment_status", "payment_status", StringType(), max_length=50, required=True
    ),
    Field("days_past_due", "days_past_due", LongType(), required=True),
    Field("last_payment_date", "last_payment_date", DateType()),
    Field("monthly_transactions", "monthly_transactions", LongType(), required=True),
    Field(
        "avg_transaction_amount",
        "avg_transaction_amount",
        DecimalType(10, 2),
        required=True,
    ),
    Field(
        "common_category",
        "common_category",
        StringType(),
        max_length=100,
        required=True,
    ),
    Field("customer", "customer", VariantType(), required=True),
)
CREDIT_COLUMNS = tuple(field.column for field in CREDIT_FIELDS)


def _schema(*fields: Field, **columns: DataType) -> StructType:
    column_types = {field.column: field.data_type for field in fields} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CREDIT_SCHEMA = _schema(*CREDIT_FIELDS)
CREDIT_WITH_JSON_TEXT_SCHEMA = _schema(*CREDIT_FIELDS[:-1], customer_json=StringType())
CREDIT_REJECTS_SCHEMA = _schema(
    source_file=StringType(), record=StringType(), reason=StringType()
)
CREDIT_LOAD_HISTORY_SCHEMA = _schema(
    path=StringType(),
    source_file=StringType(),
    is_readable=BooleanType(),
    rows_loaded=LongType(),
    rows_rejected=LongType(),
    loan_amount_sum=DecimalType(38, 2),
    latest_record_ts=TimestampNTZType(),
    rows_with_category=LongType(),
    rows_with_city=LongType(),
)
STAGING_SCHEMA = _schema(
    row_id=LongType(),
    source_file=StringType(),
    ingested_at=TimestampType(),
    raw_json=StringType(),
    file_row=LongType(),
)
QUERYABLE_STAGING_SCHEMA = _schema(
    raw=VariantType(), ingested_at=TimestampType(), source_file=StringType()
)
CARD_REJECTS_SCHEMA = _schema(
    source_file=StringType(),
    file_row=LongType(),
    raw_json=StringType(),
    reason=StringType(),
    rejected_at=TimestampType(),
)
CARD_ARRIVALS_SCHEMA = _schema(file_name=StringType(), modified_at=TimestampType())
CARD_LOAD_HISTORY_SCHEMA = _schema(
    file_name=StringType(),
    file_number=LongType(),
    size_bytes=LongType(),
    modified_at=TimestampType(),
    status=StringType(),
    rows_loaded=LongType(),
    rows_rejected=LongType(),
)
CONSUMED_FILES_SCHEMA = _schema(
    source_file=StringType(), consumed_at=TimestampType(), consumed_by=StringType()
)
TRANSACTIONS_SCHEMA = _schema(
    *PAYLOAD_FIELDS, source_file=StringType(), loaded_at=TimestampType()
)
# The UTC month of a transaction, used to partition the analytical table.
TRANSACTION_MONTH = "trunc(date_from_unix_date(int(floor(unix_seconds(transaction_ts) / 86400))), 'month')"
METRICS_SCHEMA = _schema(
    metric_date=DateType(),
    metric_name=StringType(),
    metric_value=LongType(),
    details=VariantType(),
    recorded_at=TimestampType(),
)
PII_CLASSIFICATION_SCHEMA = _schema(
    field_name=StringType(),
    sensitivity=StringType(),
    reason=StringType(),
    recommended_action=StringType(),
)
