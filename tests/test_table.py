"""Tests for table storage and scratch space."""

import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from lendlake.jobs import housekeeping
from lendlake.sources.filesystem import literal, path_of
from lendlake.sources.scratch import materialize, materialized, create_scratch_folder
from lendlake.sources.table import ConcurrentWriteError, BatchId, Table
from tests.support import collect_sorted_rows, read_stored_values, collect_sorted_values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table [1] 100%+é"))


@pytest.fixture
def numbers(spark):
    return lambda start, end: spark.range(start, end, numPartitions=1)


def ids(table: Table) -> list[int]:
    return collect_sorted_values(table.read(), "id")


def test_reading_unwritten_table_requires_declared_schema(table, warehouse):
    assert warehouse["dq_metrics"].read().collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(table, numbers):
    table.append(numbers(0, 2))
    snapshot_df = table.read()
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert collect_sorted_values(snapshot_df, "id") == [0, 1] and ids(table) == [10, 11]


def test_failed_write_leaves_table_unchanged(spark, table, numbers):
    table.append(numbers(0, 2))
    with pytest.raises(Exception, match="broken row"):
        table.append(
            spark.range(0, 8, numPartitions=4).filter(
                F.assert_true(F.col("id") < 7, "broken row").isNull()
            )
        )
    assert ids(table) == [0, 1] and table.version == 1


def test_writes_with_batch_id_are_idempotent_across_restarts(spark, table, numbers):
    for batch_number in range(5):
        table.append(
            numbers(batch_number, batch_number + 1), BatchId("stream", batch_number)
        )
    reopened_table = Table(spark, table.path)
    reopened_table.append(numbers(4, 5), BatchId("stream", 4))
    reopened_table.replace(numbers(0, 0), BatchId("stream", 3))
    reopened_table.append(numbers(9, 10), BatchId("another stream", 0))
    assert ids(table) == [0, 1, 2, 3, 4, 9]


def test_rewrite_replaces_only_affected_folders(table, numbers):
    for start in (0, 10, 20):
        table.append(numbers(start, start + 2))
    first_file, second_file, third_file = sorted(table.read().inputFiles())
    table.rewrite(lambda df: df.filter("id = 10"), lambda df: df.filter("id != 10"))
    assert ids(table) == [0, 1, 11, 20, 21]
    assert {first_file, third_file} < set(table.read().inputFiles())
    assert table.superseded_files() == [path_of(second_file)]

    Path(path_of(second_file).removeprefix("file:")).unlink()
    assert ids(table) == [0, 1, 11, 20, 21] and table.superseded_files() == []
    remaining_files = sorted(map(path_of, table.read().inputFiles()))
    table.replace(numbers(0, 1))
    assert table.superseded_files() == remaining_files


def test_noop_rewrite_copies_no_data(table, numbers):
    table.append(numbers(0, 5))
    table.rewrite(lambda df: df.filter("id = 9"), lambda df: df)
    assert ids(table) == sorted(read_stored_values(table, "id")) == [0, 1, 2, 3, 4]


def test_stream_rejects_glob_characters_in_path_to_prevent_duplicates(table, numbers):
    table.append(numbers(0, 1))
    with pytest.raises(ValueError, match="glob characters"):
        table.stream(table.version)


def test_overlays_replace_only_older_rows_before_and_after_compaction(spark, table):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id long, value string")

    table.append(make_df((1, "old"), (1, "old"), (2, "old"), (None, "old")))
    table.overlay(lambda _: make_df((1, "first"), (3, "first"), (None, "first")), "id")
    table.append(make_df((1, "appended"), (3, "appended")))
    table.overlay(lambda _: make_df((3, "second")), "id")
    table.append(make_df((3, "last")))
    expected = [
        (None, "first"),
        (None, "old"),
        (1, "appended"),
        (1, "first"),
        (2, "old"),
        (3, "last"),
        (3, "second"),
    ]
    assert collect_sorted_rows(table.read()) == expected

    table.fold()
    assert collect_sorted_rows(table.read()) == expected
    assert spark.read.parquet(
        *map(literal, map(path_of, table.read().inputFiles()))
    ).count() == len(expected)


def test_purge_deletes_only_files_written_by_current_run(spark, table, numbers):
    Table(spark, table.path).append(numbers(0, 1))
    table.append(numbers(1, 2))
    table.append(numbers(2, 3))
    table.rewrite(lambda df: df.filter("id < 2"), lambda df: df.limit(0))
    table.purge()
    assert (
        ids(table) == [2]
        and sorted(read_stored_values(table, "id")) == [0, 2]
        and len(table.superseded_files()) == 1
    )


def test_table_is_readable_after_move(spark, table, numbers, tmp_path):
    table.append(numbers(0, 1))
    table.append(numbers(1, 2))
    table.rewrite(
        lambda df: df.filter("id = 1"), lambda df: df.withColumn("id", F.lit(5))
    )
    shutil.move(table.path.removeprefix("file:"), tmp_path / "moved")
    assert ids(Table(spark, str(tmp_path / "moved"))) == [0, 5]


def test_external_files_are_never_modified_or_listed_as_superseded(
    spark, table, numbers, tmp_path
):
    numbers(0, 3).write.parquet(str(tmp_path / "source"))
    table.adopt(str(tmp_path / "source"))
    table.rewrite(lambda df: df, lambda df: df.filter("id > 0"))
    assert ids(table) == [1, 2] and table.superseded_files() == []
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "source")), "id"
    ) == [0, 1, 2]
    with pytest.raises(ValueError, match="already"):
        table.adopt(str(tmp_path / "source"))


def test_rewrite_fails_on_concurrent_write(spark, table, numbers):
    table.append(numbers(0, 1))

    def delete_with_concurrent_append(df):
        Table(spark, table.path).append(numbers(1, 2))
        return df.limit(0)

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(lambda df: df, delete_with_concurrent_append)
    assert ids(table) == [0, 1]


def test_concurrent_appends_all_commit(spark, table, numbers):
    table.append(numbers(0, 1))
    original_claim_version = table._claim_version

    def claim_after_concurrent_append(pending, manifest):
        if manifest.version == 2:
            Table(spark, table.path).append(numbers(1, 2), BatchId("another", 0))
        return original_claim_version(pending, manifest)

    with mock.patch.object(table, "_claim_version", claim_after_concurrent_append):
        table.append(numbers(2, 3))
    assert ids(table) == [0, 1, 2] and table.has(BatchId("another", 0))


def test_compaction_merges_small_files(warehouse, numbers):
    for start in range(4):
        warehouse["events"].append(numbers(start, start + 1))
    housekeeping.compact(warehouse, "events")
    assert (
        ids(warehouse["events"]) == [0, 1, 2, 3]
        and len(warehouse["events"].read().inputFiles()) == 1
    )


def test_scratch_folder_uses_shared_checkpoint_dir(spark, numbers, tmp_path):
    mock_spark = mock.Mock(
        wraps=spark, conf={"spark.checkpoint.dir": str(tmp_path)}, _jvm=spark._jvm
    )
    assert create_scratch_folder(mock_spark, "test").startswith(
        f"file:{tmp_path}/test-"
    )
    assert collect_sorted_values(materialize(numbers(0, 2)), "id") == [0, 1]


def test_materialized_files_are_deleted_on_context_exit(numbers):
    with materialized(numbers(0, 2)) as df:
        (file_path,) = [
            Path(path_of(uri).removeprefix("file:")) for uri in df.inputFiles()
        ]
        assert file_path.exists()
    assert not file_path.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock(
        conf={}, sparkContext=mock.Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "test")
