"""Tests for the trie-based Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm import jaccard_join
from lendlake.llm.jaccard_join import (
    SimilarityConfig,
    find_duplicate_groups,
    drop_near_duplicates,
    find_similar_pairs,
)
from lendlake.llm.set_trie import SetTrie
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    generate_text,
    replace_random_words,
    split_words,
)
from tests.support import collect_sorted_rows, collect_sorted_values

SETS = st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


def shingles(text, width=5):
    words = split_words(lower_ascii(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_similar_pairs(sets, threshold_percent):
    return [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in combinations(range(len(sets)), 2)
        if sets[i]
        and 100 * len(sets[i] & sets[j]) >= threshold_percent * len(sets[i] | sets[j])
    ]


def brute_force_components(sets, threshold_percent):
    labels = list(range(len(sets)))
    for i, j, _ in brute_force_similar_pairs(sets, threshold_percent):
        labels_to_merge = {labels[i], labels[j]}
        labels = [
            min(labels_to_merge) if label in labels_to_merge else label
            for label in labels
        ]
    return [
        (doc_id, len(sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(SETS, SETS, st.integers(1, 100))
def test_trie_join_matches_brute_force(indexed_sets, probe_sets, threshold_percent):
    def to_arrays_and_sizes(sets):
        return [np.array(sorted(tokens)) for tokens in sets], np.array(
            [len(tokens) for tokens in sets]
        )

    matches = SetTrie(*to_arrays_and_sizes(indexed_sets)).join(
        *to_arrays_and_sizes(probe_sets), threshold_percent
    )
    assert sorted(
        (set_id, *match)
        for set_id, probe_ids, overlaps in matches
        for match in zip(probe_ids, overlaps)
    ) == [
        (set_id, probe_id, len(indexed_set & probe_set))
        for set_id, indexed_set in enumerate(indexed_sets)
        for probe_id, probe_set in enumerate(probe_sets)
        if 100 * len(indexed_set & probe_set)
        >= threshold_percent * len(indexed_set | probe_set)
    ]


def test_components_match_brute_force_for_duplicates_chains_and_shared_passages(spark):
    chain = [generate_text(1, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 4))
    texts = [
        *chain,
        *(
            replace_random_words(generate_text(2, 150), seed, seed % 7)
            for seed in range(60)
        ),
    ]
    texts += [
        f"{generate_text(3, 80)} {generate_text(seed, seed)}" for seed in range(5, 40)
    ]
    texts += [
        "a b c d e f g",
        "A B C D E F G h",
        "k l m n o p",
        "k l m n o p q",
        "É x",
        "é x",
        "é\tX\n",
    ]
    random.Random(1).shuffle(texts)
    assert collect_sorted_rows(
        find_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    ) == brute_force_components(list(map(shingles, texts)), 75)


@pytest.fixture(scope="module")
def tangled():
    """Generate many short texts from a small vocabulary, giving large buckets and a sparse similarity graph."""
    rng = random.Random(2)
    return [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(4, 7))) for _ in range(160)
    ]


def test_finds_matches_across_distant_blocks(spark, tangled):
    result_df = find_duplicate_groups(
        make_documents_df(spark, enumerate(tangled)),
        SimilarityConfig(shingle_words=1, block_sets=3),
    )
    assert collect_sorted_rows(result_df) == brute_force_components(
        [shingles(text, 1) for text in tangled], 75
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark, tangled):
    sets = [shingles(text, 1) for text in tangled]
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, enumerate(tangled)),
        SimilarityConfig(shingle_words=1, percent=60, block_sets=20),
    )
    representative_ids = [sets.index(tokens) for tokens in sets]
    assert collect_sorted_rows(members_df) == list(enumerate(representative_ids))
    assert collect_sorted_rows(pairs_df) == [
        pair
        for pair in brute_force_similar_pairs(sets, 60)
        if pair[0] in representative_ids and pair[1] in representative_ids
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, f"{long_text} more"),
        (6, "a b"),
        (6, "a b"),
        (7, "a  b"),
    ]
    rows += [
        (None, "a b", None, None),
        (None, "alone"),
        (8, long_text[: len(long_text) // 2]),
    ]
    docs_df = make_documents_df(spark, rows)
    assert collect_sorted_rows(
        find_duplicate_groups(docs_df), "doc_id", "component_id", "component_size"
    ) == [
        *[(None, None, 1), (None, 6, 4), (1, 1, 1), (2, 2, 1), (3, 3, 1)],
        *[(4, 4, 2), (5, 4, 2), (6, 6, 4), (6, 6, 4), (7, 6, 4), (8, 8, 1)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_values(
        deduplicated_df, "doc_id"
    ) == [None, 1, 2, 3, 4, 6, 8]


def test_prunes_candidates_that_only_share_a_long_passage(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{generate_text(0, 100)} {generate_text(doc_id, 24)}")
            for doc_id in range(1, 50)
        ],
    )
    tile_row_counts = []
    original_join_tiles = jaccard_join._join_tiles

    def join_tiles_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_join_tiles(tiles_df, *args)

    with mock.patch.object(jaccard_join, "_join_tiles", join_tiles_spy):
        assert set(
            collect_sorted_values(find_duplicate_groups(docs_df), "component_size")
        ) == {1} and tile_row_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).count() == 0
