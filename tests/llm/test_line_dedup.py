"""Tests for line deduplication, checked against brute-force pairwise comparison. All corrupted lines are synthetic."""

import random
from itertools import product
from unittest import mock

import pytest
from pyspark.sql import functions as F

from lendlake.llm import frames, line_dedup
from lendlake.llm.edit_distance import (
    banded_distance,
    encode_code_points,
    is_within_distance,
)
from lendlake.llm.line_dedup import LineMatchConfig, remove_duplicate_lines
from tests.builders import make_df
from tests.llm.corpus import make_documents_df, generate_text, replace_random_words
from tests.support import (
    changed_settings,
    get_final_plan,
    collect_sorted_rows,
    get_shuffle_write_bytes,
)

LETTERS = "abé😀 "


def apply_random_edits(text, rng, num_edits):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *LETTERS])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 3, 7])
def test_banded_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices(LETTERS[: rng.randint(1, 5)], k=rng.randint(0, 70)))
        for _ in range(3000)
    ]
    pairs_df = make_df(
        spark,
        "one string, other string",
        [(text, apply_random_edits(text, rng, rng.randint(0, 9))) for text in texts],
    )
    actual = banded_distance(
        encode_code_points("one"), encode_code_points("other"), max_edits
    )
    assert (
        pairs_df.where(
            ~actual.eqNullSafe(
                F.least(F.levenshtein("one", "other"), F.lit(max_edits + 1))
            )
        ).collect()
        == []
    )


def test_is_within_distance_matches_levenshtein(spark):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(LETTERS[: rng.randint(1, 5)], k=rng.randint(0, 120)))
        for _ in range(400)
    ]
    rows = [
        (text, apply_random_edits(text, rng, rng.randint(0, 70))) for text in texts
    ] + [("", ""), ("abc", "")]
    pairs_df = make_df(spark, "one string, other string", rows).withColumn(
        "edits", F.levenshtein("one", "other")
    )
    pairs_df = pairs_df.withColumn(
        "budget",
        F.explode(F.expr("array(0, greatest(edits - 1, 0), edits, edits + 5)")),
    )
    actual = is_within_distance(
        encode_code_points("one"), encode_code_points("other"), F.col("budget")
    )
    assert (
        pairs_df.where(~actual.eqNullSafe(F.col("edits") <= F.col("budget"))).collect()
        == []
    )


def test_edit_threshold_scales_with_line_length_regardless_of_edit_position(spark):
    rows, expected = [], []
    for seed, (length, prefix_fraction, extra_edits, order) in enumerate(
        product((134, 440, 3000), (0, 0.5, 1), (0, 1), (1, -1))
    ):
        line = generate_text(seed, length)[:length]
        num_edits = length * 3 // 100 + extra_edits
        padded = ("#" * int(num_edits * prefix_fraction) + line).ljust(
            length + num_edits, "#"
        )
        rows.append((seed, "\n".join([line, padded][::order])))
        expected.append((seed, [] if extra_edits else [1]))
    assert (
        collect_sorted_rows(
            remove_duplicate_lines(make_documents_df(spark, rows)),
            "doc_id",
            "removed_lines",
        )
        == expected
    )


@pytest.mark.parametrize(
    "matching",
    [
        LineMatchConfig(),
        LineMatchConfig(max_edits=2, min_near_length=12, crowd=3),
    ],
    ids=["usual", "crowded"],
)
def test_removed_lines_match_brute_force(spark, matching):
    rng = random.Random(1)
    originals = [
        "".join(rng.choices(LETTERS, k=length))
        for length in [*range(10, 76), *range(124, 132), 254, 257]
    ]
    originals += [
        "the same start, " + "".join(rng.choices(LETTERS, k=30)) for _ in range(26)
    ]
    lines = [
        apply_random_edits(line, rng, rng.randint(0, 5))
        for line in originals
        for _ in range(4)
    ]
    for length in (133, 135, 167, 200, 300, 500):
        line = "".join(rng.choices(LETTERS, k=length))
        lines += [
            apply_random_edits(line, rng, rng.randint(0, length // 25))
            for _ in range(6)
        ]
    rng.shuffle(lines)
    lines_df = make_df(spark, "place int, line string", enumerate(lines)).where(
        F.trim("line") != ""
    )
    shorter_length = F.least(F.length("line"), F.length("earlier"))
    edit_threshold = F.greatest(
        F.floor(shorter_length * matching.edits_per_hundred / 100),
        F.lit(matching.max_edits),
    )
    is_similar = (shorter_length >= matching.min_near_length) & (
        F.levenshtein("line", "earlier") <= edit_threshold
    )
    is_duplicate = (F.col("before") < F.col("place")) & (
        is_similar | (F.col("line") == F.col("earlier"))
    )
    duplicate_positions = {
        row.place
        for row in lines_df.join(
            lines_df.toDF("before", "earlier"), is_duplicate, "left_semi"
        ).collect()
    }

    starts = range(0, len(lines), 6)
    result_df = remove_duplicate_lines(
        make_documents_df(
            spark, [(start, "\n".join(lines[start : start + 6])) for start in starts]
        ),
        matching,
    )
    assert len(duplicate_positions) > 80 and collect_sorted_rows(
        result_df, "doc_id", "text", "removed_lines"
    ) == [
        (
            start,
            "\n".join(
                lines[start + offset]
                for offset in range(6)
                if start + offset not in duplicate_positions
            ),
            [offset for offset in range(6) if start + offset in duplicate_positions],
        )
        for start in starts
    ]


def test_handles_edge_case_rows_without_python_udfs(spark):
    line = generate_text(1, 12)
    long_line = generate_text(2, 100_000)
    blank_line = " " * 50
    rows = [
        (1, None),
        (2, ""),
        (None, line, None, None),
        (3, f"Yes.\n{line}\n\nYes.\n{blank_line}\n{blank_line}\n{line}!"),
    ]
    rows += [
        (4, long_line),
        (4, long_line),
        (5, f"x{long_line}y"),
        (6, f"uvwx{long_line}yz"),
        (7, f"uv{line}wxyz"),
    ]
    docs_df = make_documents_df(spark, rows)
    with mock.patch.object(
        frames, "materialized", wraps=frames.materialized
    ) as materialized_spy:
        result_df = remove_duplicate_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "removed_lines"]
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_lines") == [
        *[
            (None, line, []),
            (1, None, []),
            (2, "", []),
            (3, f"Yes.\n\n{blank_line}\n{blank_line}", [1, 3, 6]),
        ],
        *[
            (4, long_line, []),
            (4, long_line, []),
            (5, "", [0]),
            (6, "", [0]),
            (7, f"uv{line}wxyz", []),
        ],
    ]
    plans = [
        get_final_plan(result_df),
        *(
            call.args[0]._jdf.queryExecution().analyzed().toString()
            for call in materialized_spy.mock_calls
        ),
    ]
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "InArrow", "InPandas")
    )


def test_shuffle_size_is_bounded_for_long_lines(spark):
    rows = [
        (
            seed,
            f"{generate_text(seed, 300)} {generate_text(seed // 100, 6)} {generate_text(1000 + seed, 300)}",
        )
        for seed in range(10, 410)
    ]
    docs_df = make_documents_df(spark, rows)
    bytes_before = get_shuffle_write_bytes(spark)
    assert (
        remove_duplicate_lines(docs_df).where(F.size("removed_lines") > 0).collect()
        == []
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 7 * sum(
        len(text) for _, text in rows
    )


def test_finds_near_duplicates_in_hot_bucket_without_broadcast(spark):
    rng = random.Random(2)
    lines = [
        "the same start, " + "".join(rng.choices("abcdefgh “”", k=44))
        for _ in range(300)
    ]
    rows = list(
        enumerate(
            lines
            + [
                f"{line[:20]}#{line[20:35]}#{line[36:50]}{line[51:]}"
                for line in lines[::10]
            ]
        )
    )
    with mock.patch.object(frames, "_BROADCAST_ROWS", 0):
        result_df = remove_duplicate_lines(
            make_documents_df(spark, rows), LineMatchConfig(crowd=2)
        )
    assert collect_sorted_rows(result_df, "doc_id", "removed_lines") == [
        (doc_id, [0] if doc_id >= 300 else []) for doc_id, _ in rows
    ]


def test_shuffle_size_scales_linearly_with_near_duplicate_count(spark):
    def measure_shuffle_bytes(num_docs):
        rows = [
            (doc_id, replace_random_words(generate_text(1, 100), doc_id, 1))
            for doc_id in range(1, num_docs)
        ]
        docs_df = make_documents_df(spark, [(0, generate_text(1, 100)), *rows])
        bytes_before = get_shuffle_write_bytes(spark)
        result_df = remove_duplicate_lines(docs_df, LineMatchConfig(crowd=16))
        assert collect_sorted_rows(result_df, "doc_id", "removed_lines") == [
            (doc_id, [0] if doc_id else []) for doc_id in range(num_docs)
        ]
        return get_shuffle_write_bytes(spark) - bytes_before

    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        small_run_bytes = measure_shuffle_bytes(250)
        large_run_bytes = measure_shuffle_bytes(1000)
    assert (
        large_run_bytes < 4.5 * small_run_bytes
        and large_run_bytes < 20 * 1000 * len(generate_text(1, 100))
    )


def test_finds_all_matches_across_tiles_of_large_cluster(spark):
    rng = random.Random(3)
    line = generate_text(3, 20)[:70]
    lines = list(
        dict.fromkeys(line + "".join(rng.sample("0123456789", 10)) for _ in range(400))
    )
    lines += [f"#{line[1:]}" for line in lines[::7]]
    lines_df = make_df(spark, "place int, line string", enumerate(lines))
    is_duplicate = (F.col("before") < F.col("place")) & (
        F.levenshtein("line", "earlier", 3) >= 0
    )
    duplicates_df = lines_df.join(
        lines_df.toDF("before", "earlier"), is_duplicate, "left_semi"
    )
    result_df = remove_duplicate_lines(
        make_documents_df(spark, list(enumerate(lines))), LineMatchConfig(crowd=8)
    )
    assert collect_sorted_rows(
        result_df.where(F.size("removed_lines") > 0), "doc_id"
    ) == collect_sorted_rows(duplicates_df, "place")


def test_counts_characters_only_for_lines_sharing_a_segment(spark):
    rng = random.Random(5)
    counted_lines = []
    original_count_chars = line_dedup._tallies
    lines = ["".join(rng.choices("abcdefgh ", k=200)) for _ in range(50)]
    lines.append(f"{lines[0]}!")

    def count_chars_spy(lines_df):
        counted_lines.extend(line for (line,) in collect_sorted_rows(lines_df, "line"))
        return original_count_chars(lines_df)

    with mock.patch.object(line_dedup, "_tallies", count_chars_spy):
        result_df = remove_duplicate_lines(
            make_documents_df(spark, list(enumerate(lines)))
        )
    assert collect_sorted_rows(
        result_df.where(F.size("removed_lines") > 0), "doc_id"
    ) == [(50,)]
    assert counted_lines == [lines[0], lines[50]]


def test_filters_candidate_pair_once_regardless_of_shared_segment_count(spark):
    line = generate_text(1, 1000)
    candidates = []
    original_filter = line_dedup._with_a_similar_line

    def filter_spy(candidates_df, *args):
        candidates.extend(collect_sorted_rows(candidates_df, "key", "id"))
        return original_filter(candidates_df, *args)

    with mock.patch.object(line_dedup, "_with_a_similar_line", filter_spy):
        result_df = remove_duplicate_lines(
            make_documents_df(spark, [(1, line), (2, replace_random_words(line, 1, 3))])
        )
    assert collect_sorted_rows(result_df, "doc_id", "removed_lines") == [
        (1, []),
        (2, [0]),
    ]
    assert len(set(candidates)) == 2


@pytest.mark.parametrize(
    "letters", ["abcdefg †", "𞤀𞤁𞤂𞤃𞤄𞤅𞤆𞤠"], ids=["spaces", "four bytes"]
)
def test_removes_near_duplicates_with_insertions_or_deletions_at_every_length(
    spark, letters
):
    rng, rows = random.Random(6), []
    for length, order in product(range(40, 520), (1, -1)):
        longer_line = line = "".join(rng.choices(letters, k=length))
        for position in rng.sample(range(length), max(3, length * 3 // 100)):
            longer_line = (
                longer_line[:position] + rng.choice("#😀 ") + longer_line[position:]
            )
        rows.append((len(rows), "\n".join([line, longer_line][::order])))
    result_df = remove_duplicate_lines(make_documents_df(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "removed_lines") == [
        (doc_id, [1]) for doc_id, _ in rows
    ]


def test_lines_sharing_two_length_bands_are_not_treated_as_hot_bucket(spark):
    rng = random.Random(7)
    lines = [
        "the same start, " + "".join(rng.choices("abcdefgh", k=47)) for _ in range(50)
    ]
    rows = list(
        enumerate(
            lines
            + [f"{line[:20]}#{line[21:40]}#{line[41:55]}#{line[56:]}" for line in lines]
        )
    )
    result_df = remove_duplicate_lines(
        make_documents_df(spark, rows), LineMatchConfig(crowd=2)
    )
    assert collect_sorted_rows(result_df, "doc_id", "removed_lines") == [
        (doc_id, [0] if doc_id >= 50 else []) for doc_id, _ in rows
    ]


def test_removes_exact_duplicates_without_broadcast(spark):
    first = generate_text(1, 20)
    second = generate_text(2, 20)
    rows = [
        (3, f"{second}\n{first}\nMenu"),
        (1, f"{first}\nMenu"),
        (1, f"{first}\nMenu"),
        (2, f"{first}!\n{first}!"),
    ]
    with mock.patch.object(frames, "_BROADCAST_ROWS", 0):
        result_df = remove_duplicate_lines(make_documents_df(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "removed_lines") == [
        (1, []),
        (1, []),
        (2, [0, 1]),
        (3, [1, 2]),
    ]


def test_removes_exact_duplicates_of_short_lines(spark):
    result_df = remove_duplicate_lines(
        make_documents_df(spark, [(1, "Menu\n}\n "), (2, "Menu\nMenus\n \n}")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_lines") == [
        (1, "Menu\n}\n ", []),
        (2, "Menus\n ", [0, 3]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(make_documents_df(spark, [])).count() == 0
