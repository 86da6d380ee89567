"""Cast credit records and validate them against the strict or lenient table schema.

A validated DataFrame has the 13 typed columns and ``source_file``. Rejected rows also have the raw ``record`` and
a ``reason``: a comma-separated list of ``field:violation`` pairs. Both schemas reject ``bad_json``, ``bad_value``
and ``too_long``; the strict schema also rejects ``missing_key`` and ``null_value``. If a JSON key is duplicated,
its last value is used.
"""

from collections.abc import Sequence
from functools import cache, lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    NullType,
    NumericType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from lendlake.functions.conversions import try_convert
from lendlake.functions.json_values import (
    scalar_text_at,
    starts_as_object,
    json_null_to_sql_null,
    value_at,
)
from lendlake.operators.joins import lookup_join, semi_join
from lendlake.operators.records import (
    CUT,
    PARSED,
    with_column_once,
    was_cut,
    with_fields,
    with_lenient_json,
)
from lendlake.schemas import CREDIT_FIELDS, Field
from lendlake.sources.credit_stage import SOURCE_PATH
from lendlake.sources.scratch import materialize

BAD_JSON = "bad_json"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
MISSING_KEY, NULL_VALUE = STRICT_ONLY = "missing_key", "null_value"


class FeedError(ValueError):
    """Raised when fail-fast validation finds an invalid feed line."""


def validate_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse and validate the ``line_text`` of each non-blank feed line, preserving ``line_id`` if present."""
    typed = with_fields(
        lines.filter(~_is_blank()),
        "line_text",
        CREDIT_FIELDS,
        CREDIT_FIELDS,
        last_key_wins=True,
    )
    validated = _with_reject_reason(typed, _line_violations(strict), F.col("line_text"))
    return validated.withColumnRenamed("feed_file", "source_file").drop(
        CUT, PARSED, "line_text"
    )


def _is_blank() -> Column:
    return ~F.col("line_text").rlike(r"(?U)\S")


@cache
def _line_violations(strict: bool) -> Column:
    record, violations = F.col(PARSED), []
    for field in CREDIT_FIELDS:
        raw = value_at(record, field.path)
        violations.append(
            _field_violation(
                field, strict, ~was_cut() & raw.isNull(), F.is_variant_null(raw)
            )
        )
    is_object = was_cut() | (record.isNotNull() & starts_as_object(F.col("line_text")))
    return F.when(is_object, F.concat_ws(",", *violations)).otherwise(f"*:{BAD_JSON}")


def validate_staged(staged_dfs: Sequence[DataFrame], strict: bool = True) -> DataFrame:
    """Align staged DataFrames by exact column name, then cast and validate all rows.

    Missing columns become null and unknown columns are ignored. Malformed customer JSON also becomes null.
    """
    typed = reduce(DataFrame.unionByName, map(_align_columns_by_name, staged_dfs))
    typed = with_lenient_json(typed, "customer", F.col("_sent.customer"))
    typed = typed.withColumn("customer", json_null_to_sql_null(F.col("customer")))
    return _with_reject_reason(typed, *_staged_violations_and_json(strict)).drop(
        "_sent", "_absent"
    )


def _align_columns_by_name(staged: DataFrame) -> DataFrame:
    typed_values, columns = _build_layout_columns(
        tuple((column.name, column.dataType) for column in staged.schema)
    )
    return staged.withColumns(typed_values).select(*columns)


@lru_cache(maxsize=64)
def _build_layout_columns(
    layout: tuple[tuple[str, DataType], ...],
) -> tuple[dict[str, Column], list[Column]]:
    """Build the casts and projection for a staged schema. Values that already have the target type are not cast.

    ``_sent`` holds the raw text of the customer and of any values that failed conversion.
    """
    source_types = dict(layout)
    typed_values = {}
    raw_texts = []
    missing_columns = []
    for field in CREDIT_FIELDS:
        name = field.path.upper()
        raw = F.col(name)
        raw_text = F.lit(None).cast("string")
        if name not in source_types:
            missing_columns.append(F.lit(field.column))
            value = F.lit(None).cast(field.data_type)
        elif field.is_json:
            raw_text = _to_json_text(raw, source_types[name])
        elif source_types[name] == field.data_type:
            value = raw
        else:
            value = _convert_staged_value(raw, source_types[name], field.data_type)
            raw_text = F.when(
                F.isnull(f"_{field.column}"), _to_json_text(raw, source_types[name])
            )
        raw_texts.append(raw_text.alias(field.column))
        if not field.is_json:
            typed_values[f"_{field.column}"] = value
    return typed_values, [
        *(F.col(name).alias(name[1:]) for name in typed_values),
        F.col(SOURCE_PATH).alias("path"),
        F.substring_index(SOURCE_PATH, "/", -1).alias("source_file"),
        F.struct(*raw_texts).alias("_sent"),
        F.array(*missing_columns).cast("array<string>").alias("_absent"),
    ]


def _convert_staged_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Convert a staged value to the target type.

    Doubles can be cast directly: Spark rounds from their shortest decimal representation, as it would for that string.
    """
    if (
        isinstance(source_type, NumericType)
        and not isinstance(source_type, FloatType)
        and isinstance(target_type, NumericType)
    ):
        return value.try_cast(
            target_type if isinstance(target_type, DecimalType) else DecimalType(38, 0)
        ).try_cast(target_type)
    return try_convert(_to_json_text(value, source_type), target_type)


@cache
def _staged_violations_and_json(strict: bool) -> tuple[Column, Column]:
    """Build expressions for a staged row's violations and its JSON quarantine record."""
    violations, values = [], []
    for field in CREDIT_FIELDS:
        raw_text = F.col(f"_sent.{field.column}")
        is_null = F.lit(True) if field.is_json else raw_text.isNull()
        violations.append(
            _field_violation(
                field, strict, F.array_contains("_absent", field.column), is_null
            )
        )
        values.append(
            (
                raw_text
                if field.is_json
                else F.coalesce(raw_text, F.col(field.column).cast("string"))
            ).alias(field.column)
        )
    return F.concat_ws(",", *violations), F.to_json(F.struct(*values))


def compute_control_totals(validated: DataFrame) -> DataFrame:
    """Compute loaded and rejected row counts and control totals per staged file, for reconciliation by the sender."""
    is_valid = F.col("reason").isNull()
    return validated.groupBy("path").agg(
        F.count_if(is_valid).alias("rows_loaded"),
        F.count_if(~is_valid).alias("rows_rejected"),
        F.sum(F.when(is_valid, F.col("loan_amount").cast("decimal(28,2)"))).alias(
            "loan_amount_sum"
        ),
        F.max(F.when(is_valid, F.col("record_ts"))).alias("latest_record_ts"),
        F.count_if(is_valid & F.isnotnull("common_category")).alias(
            "rows_with_category"
        ),
        F.count_if(
            is_valid & scalar_text_at(F.col("customer"), "address.city").isNotNull()
        ).alias("rows_with_city"),
    )


def _to_json_text(value: Column, data_type: DataType) -> Column:
    """Format a staged value as it would appear in a JSON feed, so both sources share the same conversion rules."""
    if isinstance(data_type, FloatType | DoubleType):
        return F.when(~F.isnan(value), value.cast("string"))
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return F.replace(value.cast("string"), F.lit(" "), F.lit("T"))
    if isinstance(data_type, AtomicType | NullType) and not isinstance(
        data_type, VariantType
    ):
        return value.cast("string")
    return F.to_json(value)


def _field_violation(
    field: Field, strict: bool, is_missing: Column, is_null: Column
) -> Column:
    def label(violation: str) -> Column:
        is_enforced = violation not in STRICT_ONLY or (strict and field.required)
        return F.lit(f"{field.path}:{violation}" if is_enforced else None)

    value = F.col(field.column)
    null_reason = (
        F.when(is_missing, label(MISSING_KEY))
        .when(is_null, label(NULL_VALUE))
        .otherwise(label(BAD_VALUE))
    )
    violation = F.when(value.isNull(), null_reason)
    return (
        violation.when(F.length(value) > field.max_length, label(TOO_LONG))
        if field.max_length
        else violation
    )


def _with_reject_reason(typed: DataFrame, violations: Column, raw: Column) -> DataFrame:
    is_rejected = F.col("reason") != ""
    validated = with_column_once(typed, "reason", violations)
    return validated.withColumns(
        {
            "reason": F.when(is_rejected, F.col("reason")),
            "record": F.when(is_rejected, raw),
        }
    )


def get_valid_records(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.filter(F.col("reason").isNull()).drop("reason")


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return quarantine rows for the records that failed validation."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "source_file", "record", "reason"
    )


def find_schema_violations(lines: DataFrame) -> DataFrame:
    """Return one row per strict schema violation, flagging those that also fail the lenient schema."""
    violations = validate_lines(lines).select(
        "line_id", F.explode(F.split("reason", ",")).alias("found")
    )
    violation = F.substring_index("found", ":", -1)
    return violations.select(
        "line_id",
        F.substring_index("found", ":", 1).alias("field"),
        violation.alias("violation"),
        (~violation.isin(*STRICT_ONLY)).alias("fails_lenient"),
    )


def compute_feed_control_totals(lines: DataFrame) -> DataFrame:
    """Count the total, blank, strictly valid, lenient-only and rejected lines in each feed file."""
    reason = F.col("reason")
    fails_lenient = reason.rlike(f":(?:{BAD_JSON}|{BAD_VALUE}|{TOO_LONG})")
    outcomes = {
        "strict_lines": reason.isNull(),
        "lenient_only_lines": ~fails_lenient,
        "rejected_lines": fails_lenient,
    }
    by_file = validate_lines(lines).groupBy(F.col("source_file").alias("feed_file"))
    outcome_counts = by_file.agg(
        *[F.count_if(condition).alias(name) for name, condition in outcomes.items()]
    )
    totals = lines.groupBy("feed_file").agg(
        F.count("*").alias("lines"), F.count_if(_is_blank()).alias("blank_lines")
    )
    return totals.join(outcome_counts, "feed_file", "left").fillna(0)


def find_first_errors(lines: DataFrame) -> DataFrame:
    """Report where and why a fail-fast load would stop in each feed file."""
    reason = F.col("reason")
    line_id = F.col("line_id")
    most_severe_violation = (
        F.when(reason.contains(BAD_JSON), BAD_JSON)
        .when(reason.contains(MISSING_KEY), MISSING_KEY)
        .when(reason.isNotNull(), BAD_VALUE)
    )
    validated = validate_lines(lines).withColumnRenamed("source_file", "feed_file")
    line_results = materialize(
        validated.select("feed_file", line_id, most_severe_violation.alias("reason"))
    )
    first_errors = (
        line_results.filter(reason.isNotNull())
        .groupBy("feed_file")
        .agg(
            F.min(line_id).alias("first_bad_line_id"),
            F.min_by(reason, line_id).alias("reason"),
        )
    )
    is_before_error = F.col("first_bad_line_id").isNull() | (
        line_id < F.col("first_bad_line_id")
    )
    counts = (
        lookup_join(line_results.drop("reason"), first_errors, ["feed_file"])
        .groupBy(*first_errors.columns)
        .agg(
            F.count("*").alias("record_lines"),
            F.count_if(is_before_error).alias("lines_before_stop"),
        )
        .select(
            "feed_file",
            "record_lines",
            "lines_before_stop",
            "first_bad_line_id",
            "reason",
        )
    )
    all_files = lines.select("feed_file").distinct()
    return all_files.join(counts, "feed_file", "left").fillna(
        0, ["record_lines", "lines_before_stop"]
    )


def require_valid(lines: DataFrame) -> None:
    """Raise ``FeedError`` with the file, line and reason if any line violates the strict schema."""
    errors = find_first_errors(lines).filter(F.col("reason").isNotNull())
    error = errors.orderBy("first_bad_line_id", "feed_file").first()
    if error:
        raise FeedError(
            f"{error.feed_file}, line {error.first_bad_line_id} of the feed "
            f"(record {error.lines_before_stop + 1} of the file): {error.reason}"
        )


def count_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return each duplicated txid with its row count in ``copies``."""
    counts = (
        records.filter(F.col("txid").isNotNull())
        .groupBy("txid")
        .agg(F.count("*").alias("copies"))
    )
    return counts.filter(F.col("copies") > 1)


def describe_duplicate_keys(records: DataFrame) -> DataFrame:
    """Summarize each duplicated txid. One version means exact duplicates; more than one means conflicting records."""
    comparable = (
        records.withColumn("customer", F.to_json("customer"))
        if "customer" in records.columns
        else records
    )
    # Duplicate keys are rare, so find them first and compare the wide rows only for those keys.
    versions = (
        semi_join(comparable, count_duplicate_keys(records), "txid")
        .groupBy(*records.columns)
        .count()
    )
    return versions.groupBy("txid").agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )
