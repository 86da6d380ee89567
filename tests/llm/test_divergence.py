"""Tests for divergence-based quality rules. All low-quality documents are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from lendlake.llm.divergence import (
    apply_rules,
    jensen_shannon_distance,
    fit_language_profiles,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import sort_nulls_first, collect_sorted_rows

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 40 + 10 * doc_id, lang), lang)
    for doc_id, lang in enumerate(["en", "de"] * 15)
]
LOW_QUALITY_DOCS = {
    100: generate_text(1).upper(),
    101: " ".join(f"{word}###" for word in generate_text(2).split()),
    102: " ".join(word for word in generate_text(3, 600).split() if len(word) > 5),
    103: generate_text(4, 400, "de"),
    106: " | ".join(word for word in generate_text(9, 110).split() if len(word) > 5),
}


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_profiles(
        make_documents_df(
            spark,
            [
                *CLEAN_DOCS,
                *LOW_QUALITY_DOCS.items(),
                (104, "$$$ " * 50_000),
                (105, None, None),
            ],
        )
    )


def test_distance_ranges_from_zero_for_identical_to_one_for_disjoint():
    distances = jensen_shannon_distance(
        np.array([[5, 0], [0, 3], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, 0.557923])


def test_language_profiles_are_robust_to_low_quality_outliers(references):
    assert (
        list(references) == ["de", "en"] and "the" in references["en"].common_words[:8]
    )
    assert references["en"].character_shares[0] > 0.75 and references[
        "en"
    ].word_shares.sum() == pytest.approx(1)


def test_rejects_only_low_quality_and_wrong_language_docs(spark, references):
    tagged_docs = [
        (200, generate_text(5, 300, "de"), None),
        (201, generate_text(6), " EN-gb"),
        (202, generate_text(7, 300), "klingon"),
    ]
    results = collect_by_doc_id(
        apply_rules(
            make_documents_df(
                spark,
                [
                    *CLEAN_DOCS,
                    *LOW_QUALITY_DOCS.items(),
                    *tagged_docs,
                    (203, generate_text(8, 25)),
                ],
            ),
            references,
        )
    )
    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == set(
        LOW_QUALITY_DOCS
    )
    assert not any(row["base_failed"] for row in results.values())
    assert [results[doc_id]["reference_lang"] for doc_id in (200, 201, 202)] == [
        "de",
        "en",
        "en",
    ]
    assert (
        results[203]["word_distance"] is None
        and results[203]["character_distance"] < 0.2
    )


def reference_base_counts(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_base_counts_match_brute_force_on_edge_cases(spark):
    repeated_text = f"{generate_text(1, 9)} {generate_text(1, 9)} "
    texts = [
        None,
        "",
        " \t\n\x0b",
        "a\xa0b 😀<>\n\na\r\na\r\n \n \n\x1c\n\x1c",
        "x " * 9,
        generate_text(1, 8),
        generate_text(1, 8),
    ]
    texts += [
        repeated_text + generate_text(2, 42),
        repeated_text + generate_text(2, 41),
        generate_text(3, 19),
        generate_text(3, 20),
        generate_text(4, 900_000) + " " + repeated_text,
    ]
    rows = [*enumerate(texts), (None, generate_text(5)), (3, texts[3])]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    actual = collect_sorted_rows(
        apply_rules(make_documents_df(spark, rows), {}), *columns
    )
    assert actual == sort_nulls_first(
        (doc_id, *reference_base_counts(text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_profiles_or_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        fit_language_profiles(empty_df) == {} and apply_rules(empty_df, {}).count() == 0
    )
