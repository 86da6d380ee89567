"""Test helpers for comparing Spark results with SQL and Python values, inspecting plans and injecting failures."""

import math
import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.dataset import TABLES
from lendlake.sources.table import Table


def get_dataset_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in in-process DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(statement, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance to allow for rounding error in large sums.
    """
    actual, expected = _normalize_for_comparison(actual), _normalize_for_comparison(
        expected
    )
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ], f"{actual.schema.types} != {expected.schema.types}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                both_doubles = isinstance(actual_value, float) and isinstance(
                    expected_value, float
                )
                matches = (
                    math.isclose(
                        actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
                    )
                    if both_doubles
                    else actual_value == expected_value
                )
                assert (
                    matches
                ), f"{name}: {actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type) and data_type.tz:
            return pa.timestamp("us", "UTC")
        return (
            pa.string()
            if pa.types.is_large_string(data_type) or pa.types.is_string_view(data_type)
            else data_type
        )

    table = table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )
    doubles_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in doubles_last])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, nulls first. TimestampType values are timezone-aware."""
    table = df.select(*(columns or df.columns)).toArrow()
    return sort_nulls_first(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_stored_values(table: Table, column: str) -> list:
    """Read a column from every Parquet file under the table's directory, including unreferenced files."""
    files = Path(table.path.removeprefix("file:")).rglob("*.parquet")
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read([column])[column].to_pylist()
    ]


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().rsplit("== Initial Plan ==", 1)[0]


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by the local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def changed_settings(spark: SparkSession, settings: dict):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at(table: Table, after_write: bool = False):
    """Fail the enclosed job just before the table's next commit, or just after it if `after_write` is set."""
    publish = table._publish

    def fail_on_publish(*args, **kwargs):
        if after_write:
            publish(*args, **kwargs)
        raise RuntimeError("simulated stop")

    with mock.patch.object(table, "_publish", fail_on_publish), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
