"""Tests for license detection and inheritance on a synthetic source tree."""

import math

import pytest

from lendlake.llm.license_templates import NO_LICENSE_GRANTED, TEMPLATES
from lendlake.llm.licenses import UNKNOWN_LICENSE, detect_licenses
from tests.builders import make_df
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import collect_sorted_rows, collect_sorted_values

FULL_LICENSE_TEXTS = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def make_files_df(spark, files):
    return add_conflicting_columns(
        make_df(spark, "doc_id bigint, path string, text string", files)
    )


def make_license_header(text):
    return "".join(
        f"# {line}\n#\n"
        for line in f"Copyright (c) 2020 Example Makers. All rights reserved.\n{text}".split(
            "\n"
        )
    )


def test_classifies_license_headers_and_notices(spark):
    cases = [
        (spdx, make_license_header(FULL_LICENSE_TEXTS[spdx]) + "import os\n")
        for spdx in FULL_LICENSE_TEXTS
    ]
    cases += [
        (
            "CC-BY-SA-4.0",
            f"{generate_text(1, 50_000)} This text is licenced under CC BY-SA 4.0. {generate_text(2)}",
        ),
        ("GPL-3.0", "// SPDX-License-Identifier: GPL-3.0"),
        ("GPL-2.0", "Released under the GNU General Public License v2"),
        ("MIT", "All rights reserved.\n\nWidget is released under the MIT license."),
        (NO_LICENSE_GRANTED, "Copyright 2020 Example Makers. All rights reserved."),
        (
            None,
            "She lost her driving license on the way to a lecture at MIT last winter.",
        ),
        (None, "Add version 2.0 to the general public folder."),
    ]
    result_df = detect_licenses(
        make_files_df(
            spark,
            [(doc_id, f"{doc_id}.py", text) for doc_id, (_, text) in enumerate(cases)],
        )
    )
    assert [
        name for _, name in collect_sorted_rows(result_df, "doc_id", "license")
    ] == [name for name, _ in cases]


def test_cosine_similarity_uses_tfidf_weighted_unigrams_and_bigrams(spark):
    templates = [("A", "license alpha"), ("B", "license beta")]
    result_df = detect_licenses(
        make_files_df(
            spark, [(1, "LICENSE", "license alpha alpha"), (2, "COPYING", "license")]
        ),
        templates,
        0.1,
    )
    common_idf_sq = math.log(3 / 2) ** 2
    rare_idf_sq = math.log(3) ** 2
    repeated_tf = 1 + math.log(2)
    cosine = (common_idf_sq + (repeated_tf + 1) * rare_idf_sq) / math.sqrt(
        (common_idf_sq + (repeated_tf**2 + 2) * rare_idf_sq)
        * (common_idf_sq + 2 * rare_idf_sq)
    )
    tied_cosine = math.sqrt(common_idf_sq / (common_idf_sq + 2 * rare_idf_sq))
    assert collect_sorted_rows(result_df, "doc_id", "license", "cosine") == [
        (1, "A", pytest.approx(cosine)),
        (2, "A", pytest.approx(tied_cosine)),
    ]


def test_inherits_nearest_ancestor_license_including_edge_cases(spark):
    files = [
        (1, "a/LICENSE", FULL_LICENSE_TEXTS["MIT"]),
        (2, "a/b/c/deep.py", None),
        (3, "/a//./vendor/Copying.txt", FULL_LICENSE_TEXTS["BSD-3-Clause"]),
        (4, "a/vendor/x/lib.c", ""),
        (4, "a/vendor/x/lib.c", ""),
        (5, "a/vendor/own.c", "/* Licensed under the Apache License, Version 2.0 */"),
        (6, "a/secret/LICENSE.md", "Ask us first."),
        (7, "a/secret/plan.txt", generate_text(1)),
        (8, "ab/license.py", "print()"),
        (9, None, generate_text(2)),
        (None, "a/vendored.txt", generate_text(3)),
    ]
    assert collect_sorted_rows(
        detect_licenses(make_files_df(spark, files)),
        "doc_id",
        "license",
        "origin",
        "license_path",
    ) == [
        (None, "MIT", "inherited", "a/LICENSE"),
        (1, "MIT", "own", "a/LICENSE"),
        (2, "MIT", "inherited", "a/LICENSE"),
        (3, "BSD-3-Clause", "own", files[2][1]),
        *[(4, "BSD-3-Clause", "inherited", files[2][1])] * 2,
        (5, "Apache-2.0", "own", "a/vendor/own.c"),
        (6, UNKNOWN_LICENSE, "own", "a/secret/LICENSE.md"),
        (7, UNKNOWN_LICENSE, "inherited", "a/secret/LICENSE.md"),
        (8, None, None, None),
        (9, None, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_values(detect_licenses(make_files_df(spark, [])), "license")
        == []
    )
