"""Test the quality classifier and its site priors. All low-quality and toxic text here is synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from lendlake.llm import classifier, site_quality
from lendlake.llm.queries import fit_quality_detectors, document_host_and_path
from tests.builders import make_df
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, collect_sorted_values

TEXT_CORRUPTIONS = {
    0: str.upper,
    1: lambda text: text.replace(" ", "### "),
    2: lambda text: " ".join(word for word in text.split()[:5] for _ in range(20)),
    3: lambda text: f"{text[:200]} you nitwit, you dolt {text[200:]}",
}


def generate_document_text(doc_id):
    return TEXT_CORRUPTIONS.get(doc_id % 12, str)(
        generate_text(doc_id, 40 + doc_id % 150)
    )


def make_labels_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "doc_id bigint, quality int, toxic int", rows)
    )


@pytest.fixture(scope="module")
def detectors(spark):
    labels = [
        (doc_id, int(doc_id % 12 > 2), int(doc_id % 12 == 3)) for doc_id in range(300)
    ]
    edge_case_labels = [(None, 0, 1), (4, None, None), (5, 1, 0), (9999, 0, 1)]
    return fit_quality_detectors(
        make_documents_df(
            spark, [(doc_id, generate_document_text(doc_id)) for doc_id in range(300)]
        ),
        make_labels_df(spark, labels + edge_case_labels),
    )


def test_rejects_held_out_low_quality_and_toxic_docs(spark, detectors):
    docs = make_documents_df(
        spark,
        [
            (doc_id, generate_document_text(doc_id), "en", f"site{doc_id % 5}")
            for doc_id in range(300, 600)
        ],
    )
    predictions = collect_by_doc_id(
        site_quality.classify(docs, detectors, *document_host_and_path())
    )
    assert (
        sum(row["kept"] == (doc_id % 12 > 3) for doc_id, row in predictions.items())
        >= 297
    )
    assert {"nitwit", "dolt"} <= set(detectors["toxicity"].cues)


def test_learns_toxic_stems_in_low_resource_language_and_ignores_near_duplicates(spark):
    clean = [generate_text(seed) for seed in range(400)]
    toxic = [f"{generate_text(seed)} nitwit" for seed in range(400, 440)]
    toxic += [
        f"{generate_text(seed, lang='de')} schuft{suffix}"
        for seed, suffix in enumerate("e en ig ige iger igen in s".split())
    ]
    toxic += [f"{generate_text(500)} nitwit harmless {index}" for index in range(10)]
    labels = [
        (doc_id, 1, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))
    ]
    cues = fit_quality_detectors(
        make_documents_df(spark, enumerate(clean + toxic)),
        make_labels_df(spark, labels),
    )["toxicity"].cues
    assert {"nitwit", "schuf-"} <= set(cues) and "harmless" not in cues


def test_handles_edge_case_rows(spark, detectors):
    rows = [
        (None, generate_text(1), None, None),
        (1, generate_text(2, 200_000)),
        *[(2, generate_document_text(0))] * 2,
        *[(3, generate_text(3))] * 2,
    ]
    docs = make_documents_df(spark, [*rows, (4, None), (5, "")])
    predictions = collect_sorted_rows(
        site_quality.classify(docs, detectors, *document_host_and_path()),
        "doc_id",
        "kept",
        "junk_evidence",
    )
    assert [row[:2] for row in predictions[:-2]] == [
        (None, True),
        (1, True),
        (2, False),
        (2, False),
        (3, True),
        (3, True),
    ]
    assert predictions[-2][1:] == predictions[-1][1:]
    accepted_df = site_quality.drop_rejected(docs, detectors, *document_host_and_path())
    assert accepted_df.columns == docs.columns and collect_sorted_values(
        accepted_df, "doc_id"
    ) == [doc_id for doc_id, is_kept, _ in predictions if is_kept]


def compute_posteriors(spark, sites):
    """Return the posterior for one extra document with neutral evidence on each site.

    Each site is a (host, path, document count, defect rate) tuple.
    """
    rng = random.Random(1)
    rows = [
        (None, host, path, 0.99 if rng.random() < defect_rate else 0.01)
        for host, path, doc_count, defect_rate in sites
        for _ in range(doc_count)
    ]
    rows += [
        (doc_id, host, path, 0.5) for doc_id, (host, path, _, _) in enumerate(sites)
    ]
    evidence_df = make_df(
        spark, "doc_id bigint, host string, path string, junk double", rows
    )
    return collect_by_doc_id(
        site_quality.with_site_posteriors(evidence_df, ["junk"]).filter(
            "doc_id IS NOT NULL"
        )
    )


def test_large_site_priors_resolve_ambiguous_docs_and_sparse_sites_back_off(spark):
    sites = [
        ("good", "news", 300, 0.02),
        ("good", "forum", 100, 0.5),
        ("good", "new", 0, 0),
        ("farm", "a", 200, 0.9),
    ]
    sites += [
        ("lone", "a", 0, 0),
        ("tiny", "a", 1, 1),
        ("farm", "b", 200, 0.8),
        ("fine", "a", 600, 0.1),
        ("fine", "b", 600, 0.05),
    ]
    posteriors = compute_posteriors(spark, sites)
    news, forum, new, farm, lone, tiny, *_ = (
        posteriors[doc_id]["junk_probability"] for doc_id in range(len(sites))
    )
    assert (
        news < new < 0.5 < forum < farm
        and lone == pytest.approx(0.5)
        and 0.5 < tiny < farm
    )
    assert posteriors[2]["junk_path_rate"] == pytest.approx(
        posteriors[2]["junk_host_rate"]
    )


def test_pools_sites_that_differ_only_by_sampling_noise(spark):
    posteriors = compute_posteriors(
        spark, [(f"host{index // 4}", f"path{index}", 30, 0.2) for index in range(120)]
    )
    assert all(
        row["junk_probability"] == pytest.approx(0.5, abs=0.06)
        for row in posteriors.values()
    )


def test_extracts_host_and_top_level_directory_from_url(spark):
    urls = [
        "HTTPS://me@WWW.Example.com:80/News/a/b?x=/y/",
        "example.org/page.html",
        None,
    ]
    parsed_df = (
        make_df(spark, "url string", zip(urls))
        .select(*site_quality.host_and_path(F.col("url")))
        .toDF("host", "path")
    )
    assert collect_sorted_rows(parsed_df) == [
        (None, None),
        ("example.com", "news"),
        ("example.org", ""),
    ]


def test_untrained_classifier_keeps_all_docs_and_handles_empty_input(spark):
    docs = make_documents_df(spark, [(0, generate_document_text(0))])
    untrained = classifier.fit(
        docs, make_labels_df(spark, []), {"junk": F.col("quality") == 0}
    )
    assert collect_sorted_values(
        site_quality.classify(docs, untrained, *document_host_and_path()), "kept"
    ) == [True]
    assert (
        site_quality.classify(
            docs.limit(0), untrained, *document_host_and_path()
        ).count()
        == 0
    )
