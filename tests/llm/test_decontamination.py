"""Tests for benchmark decontamination, checked against a dynamic programming reference implementation."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm.decontamination import (
    MatchConfig,
    find_best_match,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from tests.builders import make_df
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    replace_random_words,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, collect_sorted_values


def make_benchmark_df(spark, items):
    return add_conflicting_columns(make_df(spark, "item_id bigint, text string", items))


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_token in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_token in enumerate(pattern, 1):
            column.append(
                min(
                    previous[row] + 1,
                    column[-1] + 1,
                    previous[row - 1] + (pattern_token != text_token),
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(error_percent=35, block_bytes=200)],
    ids=["one block", "blocks"],
)
def test_finds_all_matches_within_edit_threshold(spark, matching):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randint(3, 16)) for _ in range(20)]
    texts = [rng.choices("abcd", k=rng.randint(0, 60)) for _ in range(80)]
    expected = [
        (doc_id, item_id, len(pattern), *best)
        for doc_id, text in enumerate(texts)
        for item_id, pattern in enumerate(items)
        if len(pattern) >= 5
        and (best := reference_edit_distance(pattern, text))[0]
        <= len(pattern) * matching.error_percent // 100
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert (
        collect_sorted_rows(find_benchmark_matches(docs_df, benchmark_df, matching))
        == expected
        and len(expected) > 50
    )


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 30)
    question = "这是一个用来测试的问题吗"
    rows = [
        (1, f"{generate_text(2, 700_000)} {item.upper().replace('.', '!')}"),
        (2, replace_random_words(item, 1, 6)),
        (2, replace_random_words(item, 1, 6)),
        (3, replace_random_words(item, 1, 7)),
        (4, item[:100]),
        (5, item[100:]),
        (6, None),
        (7, ""),
        (None, f"前言{question.replace('测', '考')}", None, None),
    ]
    docs_df = make_documents_df(spark, rows)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (2, item),
            (None, question),
            (3, None),
            (4, ""),
            (5, "the"),
        ],
    )
    expected_clean = [(doc_id, False, [], None) for doc_id in range(3, 8)]
    expected_flagged = [
        (None, True, [], 1),
        (1, True, [1, 2], 0),
        (2, True, [1, 2], 6),
        (2, True, [1, 2], 6),
    ]
    assert (
        collect_sorted_rows(flag_contaminated(docs_df, benchmark_df))
        == expected_flagged + expected_clean
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_values(
        clean_df, "doc_id"
    ) == [3, 4, 5, 6, 7]


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    assert (
        find_benchmark_matches(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, generate_text(1))]),
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, generate_text(1))]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
