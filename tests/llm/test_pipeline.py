"""Test the pipeline on a synthetic corpus with known defects, and the corpus queries on a generated dataset."""

import pytest

import corpus_pipeline
from lendlake.llm import queries
from lendlake.sources.scratch import materialize
from tests.builders import make_df
from tests.llm.corpus import make_documents_df, generate_text, replace_random_words
from tests.support import (
    changed_settings,
    get_dataset_dir,
    collect_sorted_rows,
    get_shuffle_write_bytes,
    collect_sorted_values,
)

ITEM = generate_text(500, 40)
FOOTER = generate_text(501, 12)
CLEAN_DOCS = [(doc_id, f"{generate_text(doc_id)}\n{FOOTER}") for doc_id in range(40)]
LOW_QUALITY_DOCS = [(doc_id, generate_text(doc_id).upper()) for doc_id in range(40, 60)]
DUPLICATE_AND_CONTAMINATED_DOCS = [
    (60, CLEAN_DOCS[1][1]),
    (61, replace_random_words(generate_text(2), 1, 2)),
    (62, f"{generate_text(62)} {replace_random_words(ITEM, 1, 3)}"),
]
# A near-duplicate with different line breaks, which line-level deduplication cannot detect.
DUPLICATE_AND_CONTAMINATED_DOCS += [
    (63, replace_random_words(generate_text(3), 1, 2).replace(". ", ".\n"))
]
EDGE_CASE_DOCS = [
    (70, None),
    (71, ""),
    (None, generate_text(72), None, None),
    (73, generate_text(73)),
    (73, generate_text(73)),
    (74, generate_text(74, 50_000)),
]


def write_dataset(spark, data_dir, docs, labels, benchmark_items):
    make_documents_df(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_docs_and_preserves_edge_case_rows(spark, tmp_path):
    labels = [(doc_id, int(doc_id < 40), 0) for doc_id in range(60)]
    data_dir = write_dataset(
        spark,
        tmp_path,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_AND_CONTAMINATED_DOCS
        + EDGE_CASE_DOCS,
        labels,
        [(1, ITEM)],
    )
    docs = queries.read_table(spark, data_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [range(40, 60), [60, 61], [63, 73], [62]], strict=True
    ):
        expected_ids = collect_sorted_values(docs, "doc_id")
        input_dtypes = docs.dtypes
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        docs = materialize(stage(spark, docs, data_dir))
        assert (
            collect_sorted_values(docs, "doc_id") == expected_ids
            and docs.dtypes == input_dtypes
        )
    assert collect_sorted_rows(
        docs.filter("doc_id < 2"), "doc_id", "text", "n_chars", "row"
    ) == [
        (doc_id, text, len(text), "extra")
        for doc_id, text in (CLEAN_DOCS[0], (1, generate_text(1)))
    ]
    assert (
        collect_sorted_values(pack(spark, docs, data_dir).filter("start = 0"), "doc_id")
        == expected_ids
    )


def test_duplicate_with_short_lines_is_dropped_entirely(spark):
    text = f"A title\n\n{generate_text(1)}\nThe end."
    deduplicated_df = corpus_pipeline.drop_repeated_lines(
        spark, make_documents_df(spark, [(1, text), (2, text)]), ""
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [(1, text)]


def test_line_deduplication_has_bounded_shuffle_size(spark):
    rows = [(doc_id, generate_text(doc_id, 400)) for doc_id in range(400)]
    docs = make_documents_df(spark, rows)
    bytes_before = get_shuffle_write_bytes(spark)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_sorted_rows(
                corpus_pipeline.drop_repeated_lines(spark, docs, ""), "doc_id", "text"
            )
            == rows
        )
    assert get_shuffle_write_bytes(spark) - bytes_before < 7 * sum(
        len(text) for _, text in rows
    )


def test_empty_tables_produce_no_windows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_dataset(spark, tmp_path, [], [], [])
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "query, table, claim",
    [
        (queries.divergence_rules, "documents", "avg(int(kept)) BETWEEN 0.7 AND 0.95"),
        (queries.benchmark_contamination, "documents", "avg(int(contaminated)) < 0.1"),
        (
            queries.suffix_tree_scores,
            "documents",
            "sum(if(held_out, score - base_score, 0)) > 0",
        ),
        (
            queries.personal_data_surrogates,
            "documents",
            "sum(n_replaced) > 0 AND NOT any(text LIKE '%.example.com%')",
        ),
        (
            queries.site_aware_quality,
            "documents",
            "avg(int(kept)) BETWEEN 0.7 AND 0.95",
        ),
        (
            queries.page_main_text,
            "pages",
            "min(n_chars) > 0 AND NOT any(text LIKE '%©%')",
        ),
    ],
)
def test_query_preserves_row_count_and_passes_sanity_check(spark, query, table, claim):
    data_dir = get_dataset_dir("sf0.001")
    row_count, check_passed = (
        query(spark, data_dir).selectExpr("count(*)", claim).first()
    )
    assert (
        check_passed and row_count == queries.read_table(spark, data_dir, table).count()
    )
