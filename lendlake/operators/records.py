"""Parse JSON records into typed columns, reading each record once.

Producers write nearly all records in a standard layout: the same keys in the same order, no nulls and no escapes.
A regex fast path validates and splits these at a third of the cost of parsing them and looking up their fields. All
other records fall back to Spark's variant parser, with the same result.
"""

import re
from collections.abc import Callable, Sequence
from functools import cache
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from lendlake.functions.conversions import try_convert, nullify_tokens
from lendlake.functions.json_values import (
    JSON_NUMBER_PATTERN,
    JSON_STRING_PATTERN,
    unwrap_json,
    parse_wrapped_json,
    quote_numbers,
    scalar_text_at,
    text_at,
    json_null_to_sql_null,
    value_at,
    deduplicate_json_keys,
)
from lendlake.schemas import Field

# Intermediate columns: the values extracted by the fast path, and the variant of any other parseable record.
CUT, PARSED = "_cut", "_parsed"
_REPAIRED = "_mended"

_PLAIN_TEXT = r'[^"\\\x00-\x1f]*+'
_NO_BRACES = rf'[^"{{}}\t]++|{JSON_STRING_PATTERN}'
# An object with up to one level of nested objects. Only its boundaries are matched; the parser validates it.
_NESTED_OBJECT = rf"\{{(?:{_NO_BRACES}|\{{(?:{_NO_BRACES})*+\}})*+\}}"


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate an expensive expression only once per row.

    Predicate pushdown inlines projected expressions into the filter, once per reference. Spark does not inline a
    generator's output, and the row stays in the same codegen stage.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse JSON text into a variant column, which is null if the JSON is malformed or has duplicate keys."""
    wrapped_df = with_column_once(df, name, parse_wrapped_json(text))
    return with_column_once(wrapped_df, name, unwrap_json(F.col(name)))


def with_lenient_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse JSON text like ``with_json``, but keep the last value of each duplicate key."""
    return _reparse_without_duplicate_keys(with_json(df, name, text), name, text).drop(
        _REPAIRED
    )


def _reparse_without_duplicate_keys(
    df: DataFrame,
    name: str,
    text: Column,
    preprocess: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Where the variant ``name`` is null, deduplicate the JSON keys and parse the text again."""
    repaired_df = df.withColumn(
        _REPAIRED, deduplicate_json_keys(F.when(F.isnull(name), text))
    )
    return with_column_once(
        repaired_df,
        name,
        F.coalesce(name, F.try_parse_json(preprocess(F.col(_REPAIRED)))),
    )


def with_fields(
    df: DataFrame,
    source: str,
    layout: Sequence[Field],
    fields: Sequence[Field],
    nulls: Sequence[str] = (),
    last_key_wins: bool = False,
) -> DataFrame:
    """Extract ``fields`` as typed columns from the JSON string or variant column ``source``.

    A value is null if it is missing, matches a token in ``nulls`` or fails conversion. Quoted numbers and booleans
    are treated as unquoted. ``layout`` lists all fields of the record in the order that producers write them. The
    result also includes intermediate columns, so callers should select what they need.
    """
    if isinstance(df.schema[source].dataType, VariantType):
        extracted_df = df.withColumns(
            {field.column: _get_variant_field(source, field) for field in fields}
        )
    else:
        extracted_df = _extract_fields_from_text(
            df, source, layout, fields, last_key_wins
        )
    # Convert in a separate projection: a conversion references its input twice, which would repeat the field lookup.
    return extracted_df.withColumns(
        {field.column: _convert_field(field, tuple(nulls)) for field in fields}
    )


def _extract_fields_from_text(
    df: DataFrame,
    source: str,
    layout: Sequence[Field],
    fields: Sequence[Field],
    last_key_wins: bool,
) -> DataFrame:
    paths = [
        field.path
        for field in layout
        if any(field.path == other.path for other in fields)
    ]
    indices = {field: paths.index(field.path) + 1 for field in fields}
    df = with_column_once(df, CUT, _cut(source, layout, paths))
    columns = {
        field.column: _extract_scalar(field, index)
        for field, index in indices.items()
        if not field.is_json
    }
    for field in filter(lambda field: field.is_json, fields):
        value = F.col(field.column)
        df = with_column_once(
            df, field.column, F.try_parse_json(F.get(CUT, indices[field]))
        )
        df = df.withColumn(CUT, F.when(value.isNotNull(), F.col(CUT)))
        # Numbers in nested JSON stay numeric, unless one is too long for the parser.
        text = F.coalesce(_REPAIRED, source) if last_key_wins else source
        fallback_value = value_at(
            F.coalesce(F.try_parse_json(text), PARSED), field.path
        )
        columns[field.column] = F.when(was_cut(), value).when(
            F.isnotnull(PARSED), fallback_value
        )
    unmatched = F.when(~was_cut(), F.col(source))
    df = with_json(df, PARSED, quote_numbers(unmatched))
    return (
        _reparse_without_duplicate_keys(df, PARSED, unmatched, quote_numbers)
        if last_key_wins
        else df
    ).withColumns(columns)


def _cut(source: str, layout: Sequence[Field], paths: Sequence[str]) -> Column:
    """Return the opening brace and the values at ``paths`` if the record matches ``layout``, else empty strings."""
    pattern = rf"(?s)\A(?:(\{{){_build_members_pattern(layout, paths)}\}}\r?\z|.*+)"
    group_refs = [f"${2 * index}${2 * index + 1}" for index in range(1, len(paths) + 1)]
    return F.split(
        F.regexp_replace(source, pattern, "\t".join(["$1", *group_refs])), "\t"
    )


def _build_members_pattern(
    fields: Sequence[Field], captured_paths: Sequence[str], depth: int = 0
) -> str:
    """Build a regex for the members of an object with exactly these fields. A captured value is in one of two groups."""
    members = []
    for key, group in groupby(fields, key=lambda field: field.path.split(".")[depth]):
        field, *siblings = group
        group_start = "(" if field.path in captured_paths else "(?:"
        if field.path.count(".") > depth:
            value_pattern = rf"\{{{_build_members_pattern([field, *siblings], captured_paths, depth + 1)}\}}"
        elif field.is_json:
            value_pattern = f"{group_start}){group_start}{_NESTED_OBJECT})"
        else:
            value_pattern = f'(?:"{group_start}{_PLAIN_TEXT})"|{group_start}{JSON_NUMBER_PATTERN}|true|false))'
        members.append(f'"{re.escape(key)}": ?+{value_pattern}')
    return ", ?+".join(members)


# The expressions below are cached because they are slow to build and streams need them for every micro-batch.


@cache
def was_cut() -> Column:
    """Return whether the record matched the fast path, which implies that all its fields are present and non-null."""
    return F.get(CUT, 0).eqNullSafe("{")


@cache
def _extract_scalar(field: Field, place: int) -> Column:
    return F.when(was_cut(), F.get(CUT, place)).otherwise(
        _get_variant_field(PARSED, field)
    )


@cache
def _get_variant_field(variant: str, field: Field) -> Column:
    extract = (
        value_at
        if field.is_json
        else scalar_text_at if isinstance(field.data_type, StringType) else text_at
    )
    return extract(F.col(variant), field.path)


@cache
def _convert_field(field: Field, nulls: tuple[str, ...]) -> Column:
    value = F.col(field.column)
    if field.is_json:
        return json_null_to_sql_null(value)
    return (
        nullify_tokens(value, nulls)
        if isinstance(field.data_type, StringType)
        else try_convert(value, field.data_type)
    )
