"""Physical plan tests for scans, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from lendlake.operators import ordered
from lendlake.operators.cards import quality
from lendlake.operators.joins import lookup_join
from lendlake.operators.merge import upsert
from lendlake.operators.privacy import match_rows_to_requests
from lendlake.operators.ranking import get_top_per_key
from lendlake.plans.registry import QUERIES
from lendlake.sources import parallelism
from lendlake.sources.card_stage import split_arrays
from lendlake.sources.credit_feed import read_lines
from lendlake.sources.dataset import AS_OF, Dataset
from lendlake.sources.landing import list_files
from lendlake.sources.scratch import materialize
from tests.builders import make_card_json, write_file
from tests.support import (
    changed_settings,
    get_dataset_dir,
    get_final_plan,
    collect_sorted_values,
)

# Scale down the thresholds so a few megabytes behave like a table that is far too large to broadcast.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def plan_of(spark):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda query_name: get_final_plan(
            QUERIES[query_name](spark, get_dataset_dir("sf0.001"))
        )


def make_skewed_df(spark, hot_key="0"):
    """Build a DataFrame in which a third of the rows have the same key."""
    range_df = spark.range(300_000, numPartitions=8)
    return range_df.selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize(
    "how, hot_key",
    [
        ("left", "0"),
        ("left", "NULL"),
        ("inner", "0"),
        ("left_semi", "0"),
        ("left_anti", "0"),
    ],
)
def test_lookup_join_splits_skewed_partitions_between_aggregations(spark, how, hot_key):
    skewed_df = make_skewed_df(spark, hot_key)
    with changed_settings(spark, LARGE_SCALE_CONFIG):
        joined_df = lookup_join(
            skewed_df,
            skewed_df.filter("key % 2 = 0").groupBy("key").count(),
            ["key"],
            how,
        )
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(
                *[F.max(column) for column in joined_df.columns[1:]]
            )
        )


def test_request_matching_splits_skewed_partitions(spark):
    requests_df = spark.range(3000).selectExpr("id AS request_id", "id % 2000 AS key")
    with changed_settings(spark, LARGE_SCALE_CONFIG):
        assert "skew=true" in get_final_plan(
            match_rows_to_requests(make_skewed_df(spark), requests_df, "key")
        )


def test_window_measures_chunk_only_skewed_groups(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ordered, "materialize", materialize_spy)
    with changed_settings(spark, {ordered.ROWS_PER_CHUNK_SETTING: "10000"}):
        ordered.with_window_measures(
            make_skewed_df(spark),
            ["key"],
            ["value"],
            300_000,
            before=ordered.sum_before(F.lit(1)),
        )
    chunk_sizes = collect_sorted_values(
        materialized_dfs[-1].groupBy("_piece").count(), "count"
    )
    assert max(chunk_sizes) < 20_000 and sum(chunk_sizes) == 100_000


@pytest.mark.parametrize("kind", ["card file", "feed file"])
def test_large_file_records_are_distributed_across_partitions(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr(parallelism, "LARGE_FILE_BYTES", 1000)
    for file_name, record_count in (("large.gz", 20_000), ("small.gz", 3)):
        records = [make_card_json(i) for i in range(record_count)]
        write_file(
            tmp_path, file_name, records if kind == "card file" else "\n".join(records)
        )
    with changed_settings(
        spark,
        LARGE_SCALE_CONFIG
        | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"},
    ):
        if kind == "card file":
            files = list_files(spark, str(tmp_path)).toArrow()
            records_df = parallelism.unpack_files(spark, files, split_arrays).select(
                "raw_json"
            )
        else:
            records_df = read_lines(spark, [str(tmp_path)])
        # Tasks are balanced by bytes, so reference the text column to keep it from being pruned.
        text_count = F.count(records_df.columns[-1]).alias("texts")
        partition_sizes = collect_sorted_values(
            records_df.groupBy(F.spark_partition_id()).agg(text_count), "texts"
        )
    assert sum(partition_sizes) == 20_003 and max(partition_sizes) < 10_000


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_final_plan(
        get_top_per_key(make_skewed_df(spark), ["key"], [F.desc("value")], 100)
    )
    assert re.search(
        r"Exchange hashpartitioning.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL
    )


def test_small_upsert_does_not_shuffle_target(spark):
    target_df = spark.range(3_000_000).selectExpr("id AS key", "id AS value")
    plan = get_final_plan(
        upsert(target_df, spark.range(5).selectExpr("id AS key", "0L AS value"), "key")
    )
    # The plan is printed top down, so the nearest operator above a target scan is the first to consume its rows.
    *sections_above_scans, _ = plan.split("Range (0, 3000000")
    scan_consumers = [
        re.findall("Exchange|BroadcastHashJoin", section)[-1]
        for section in sections_above_scans
    ]
    assert scan_consumers == ["BroadcastHashJoin"] * 2


def test_quality_metrics_use_single_scan(spark):
    transactions_df = Dataset(spark, get_dataset_dir("sf0.001")).read(
        "card_transactions"
    )
    assert (
        get_final_plan(quality.compute_quality_metrics(transactions_df, AS_OF)).count(
            "FileScan"
        )
        == 1
    )


def test_json_field_filter_parses_each_record_once_in_jvm(plan_of):
    plan = plan_of("card_small_transactions")
    assert plan.count("parseJson") == 1 and plan.count("split(") == 1
    assert not re.search("Python|Arrow|Exchange", plan)


def test_pending_changes_push_down_ingestion_time_filter(plan_of):
    assert "GreaterThanOrEqual(ingested_at," in plan_of("card_pending_changes")


def test_outliers_push_down_filter_and_avoid_global_sort(plan_of):
    plan = plan_of("card_amount_outliers")
    assert (
        "GreaterThan(amount,10000)" in plan
        and "TakeOrderedAndProject" in plan
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "query, column",
    [("card_auditor_view", "card_number"), ("card_change_gate", "raw_json")],
)
def test_unused_columns_are_pruned(plan_of, query, column):
    schemas = re.findall(r"ReadSchema: (\S+)", plan_of(query))
    assert schemas and not any(column in schema for schema in schemas)
