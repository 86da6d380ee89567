"""Strict JSON parsing with Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

_END_SENTINEL = "#end#"
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def parse_wrapped_json(text: Column) -> Column:
    """Parse the text as the first element of an array that ends with a sentinel; see ``unwrap_json``.

    Spark stops parsing after the first JSON value, so it would accept ``{} junk`` or two concatenated records
    as one valid record. Inside the array, trailing content either causes a parse error or shifts the sentinel.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))


def unwrap_json(wrapped: Column) -> Column:
    """Extract the value from ``parse_wrapped_json``; null unless it was one JSON value without duplicate keys."""
    is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
    return F.when(is_single_value, F.try_variant_get(wrapped, "$[0]", "variant"))


def deduplicate_json_keys(text: Column) -> Column:
    """Deduplicate keys at any depth, keeping the last value. Return null unless the text is a single JSON value.

    The variant parser rejects duplicate keys, and ``from_json`` would drop unknown keys and explicit nulls. So
    ``from_json`` only validates the syntax, and Gson (bundled with Spark) reserializes the text with numbers intact.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(
        F.concat(F.lit("["), quote_numbers(text), F.lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        strict_options,
    )
    deduplicated = F.try_reflect(
        F.lit("com.google.gson.JsonParser"), F.lit("parseString"), text
    )
    return F.when(F.get(values, 1) == _END_SENTINEL, deduplicated)


def value_at(record: Column, path: str) -> Column:
    """Extract the variant at a dotted, case-sensitive path. A missing key gives SQL null; JSON null stays a variant."""
    return F.try_variant_get(record, f"$.{path}", "variant")


def text_at(record: Column, path: str) -> Column:
    """Extract the value at the path as text: strings unquoted, JSON null as SQL null, anything else as JSON."""
    return F.try_variant_get(record, f"$.{path}", "string")


def scalar_text_at(record: Column, path: str) -> Column:
    """Like ``text_at``, but return null for objects and arrays."""
    is_nested = F.schema_of_variant(value_at(record, path)).endswith(">")
    return F.when(~is_nested, text_at(record, path))


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in JSON text, since a variant drops trailing zeros and precision beyond 38 digits."""
    prefix_pattern = rf'(?:[^"0-9-]++|{JSON_STRING_PATTERN})*+'
    return F.regexp_replace(
        text, rf"\G({prefix_pattern})({JSON_NUMBER_PATTERN})(?=\s*+[,\]}}])", '$1"$2"'
    )


def json_null_to_sql_null(value: Column) -> Column:
    """Convert JSON null to SQL null, leaving other variants unchanged."""
    return F.when(~F.is_variant_null(value), value)


def json_type(value: Column) -> Column:
    """Return the variant's JSON type: object, array, string, boolean, null or number."""
    type_map = F.create_map(
        *[F.lit(name) for pair in _JSON_TYPES.items() for name in pair]
    )
    type_name = F.try_element_at(
        type_map, F.substring_index(F.schema_of_variant(value), "<", 1)
    )
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def starts_as_object(text: Column) -> Column:
    """Check whether the text starts like a JSON object, without validating the rest."""
    return text.rlike(r"\A\s*+\{")


def json_object(**fields: Column) -> Column:
    """Build a variant object from the non-null fields."""
    return F.parse_json(
        F.to_json(
            F.struct(*[v.alias(k) for k, v in fields.items()]),
            {"ignoreNullFields": "true"},
        )
    )
