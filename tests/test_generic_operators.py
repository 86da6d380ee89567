"""Tests for window, ranking, merge and graph operators against plain Python reference results."""

import random
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import functions as F

from lendlake.operators import graphs
from lendlake.operators.merge import find_new_rows, upsert
from lendlake.operators.ordered import (
    first_after,
    last_before,
    with_window_measures,
    sum_after,
    sum_before,
)
from lendlake.operators.ranking import numbered, deduplicate_by_key, get_top_rows
from tests.builders import make_df
from tests.support import sort_nulls_first, collect_sorted_rows


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_python_reference(spark, any_piece_size, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 12 + [None] * 3 + list("abcde")),
            position,
            rng.choice([None] * 12 + [-2, 1, 5]),
        )
        for position in rng.sample(range(1000), 300)
    ]
    value_col = F.col("value")
    measures = {
        "a": sum_before(value_col),
        "b": sum_after(value_col),
        "c": last_before(value_col),
        "d": first_after(value_col),
    }
    result_df = with_window_measures(
        make_df(spark, "key string, place int, value int", rows),
        keys,
        ["place"],
        **measures,
    )

    expected = []
    for key, position, value in rows:
        partition = sorted(
            (p, v) for k, p, v in rows if v is not None and (k == key or not keys)
        )
        preceding = [v for p, v in partition if p < position]
        following = [v for p, v in partition if p > position]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                sum(following),
                ([None] + preceding)[-1],
                (following + [None])[0],
            )
        )
    assert collect_sorted_rows(result_df) == sort_nulls_first(expected)


def test_row_numbers_have_no_gaps(spark, any_piece_size):
    ranked_df = numbered(spark.range(100), "rank", [-F.col("id")])
    assert collect_sorted_rows(ranked_df) == [(i, 100 - i) for i in range(100)]


def test_top_rows_break_ties_with_nulls_last(spark):
    df = make_df(
        spark,
        "name string, size int",
        [(None, 2), ("b", 2), ("B", 2), ("B", 2), ("a", 1), ("a", None)],
    )
    assert [tuple(row) for row in get_top_rows(df, "size", 4).collect()] == [
        ("B", 2),
        ("B", 2),
        ("b", 2),
        (None, 2),
    ]


def test_deduplicate_by_key_keeps_all_null_key_rows(spark):
    df = make_df(
        spark,
        "key int, value int",
        [(1, 1), (1, 2), (1, 2), (2, None), (None, 3), (None, 3)],
    )
    assert collect_sorted_rows(deduplicate_by_key(df, "key", [F.desc("value")])) == [
        (None, 3),
        (None, 3),
        (1, 2),
        (2, None),
    ]


def test_merge_operators_follow_sql_semantics(spark):
    schema = "value string, key int, origin string"
    target_df = make_df(
        spark,
        schema,
        [("x", 1, "t1"), ("y", 1, "t2"), ("z", 2, "t3"), ("n", None, "t4")],
    )
    source_df = make_df(
        spark,
        schema,
        [(None, 1, "s1"), ("new", 3, "s2"), ("n", None, "s3"), ("n", None, "s3")],
    )
    expected_inserts = [("n", None, "s3"), ("n", None, "s3"), ("new", 3, "s2")]
    assert (
        collect_sorted_rows(find_new_rows(target_df, source_df, "key"))
        == expected_inserts
    )
    assert collect_sorted_rows(
        upsert(target_df, source_df, "key", keep=["origin"])
    ) == sort_nulls_first(
        [
            (None, 1, "t1"),
            (None, 1, "t2"),
            ("z", 2, "t3"),
            ("n", None, "t4"),
            *expected_inserts,
        ]
    )


def test_paths_reach_roots_at_any_depth_and_exclude_cycles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000), 70)
    parents = {chain[0]: None, 2000: 9999, 2001: 2000} | {
        child: parent for parent, child in pairwise(chain)
    }
    parents |= {node: rng.choice(chain) for node in range(1000, 1050)}
    cyclic_parents = {3000: 3000, 3001: 3002, 3002: 3003, 3003: 3001, 3004: 3003}
    nodes = [
        (node, parent, node % 7) for node, parent in (parents | cyclic_parents).items()
    ]

    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents:
            path.append(parents[path[-1]])
        expected.append(
            (node, path[-1], len(path) - 1, sum(path_node % 7 for path_node in path))
        )
    paths_df = graphs.find_paths_to_roots(
        make_df(spark, "node long, parent long, weight long", nodes)
    )
    assert collect_sorted_rows(paths_df) == sorted(expected)


@pytest.mark.parametrize(
    "shortcut",
    [graphs._shorten_within_tasks, lambda edges: edges],
    ids=["local help", "none"],
)
def test_connected_components_handles_long_chains(spark, shortcut):
    rng = random.Random(3)
    nodes = [
        f"{rng.choice('aZé😀～')}{suffix}" for suffix in rng.sample(range(1000), 160)
    ]
    edges = [
        *pairwise(nodes[:60]),
        *pairwise(sorted(nodes[60:100])),
        (nodes[0], nodes[0]),
        (nodes[1], nodes[0]),
    ]
    edges += [tuple(rng.sample(nodes[100:], 2)) for _ in range(40)]

    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    with mock.patch.object(graphs, "_shorten_within_tasks", shortcut):
        components_df = graphs.connected_components(
            make_df(spark, "node string, other string", edges)
        )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
