"""Document defect classification using logistic regression on text statistics and keyword features."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import Workspace, select_id_and_text
from lendlake.llm.text import Words, character_counts, chunks, window_hashes

_MAX_KEYWORDS = 2048
# A keyword is a word or stem found mostly in defective documents, with at least this z-score against the base rate.
_MIN_KEYWORD_SIGNIFICANCE = 5.0
_MIN_KEYWORD_DOC_FREQUENCY = 5
_STEM_LENGTH = 5
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 30
# Smoothing term added to word and character counts so that very short texts do not produce extreme ratios.
_PADDING = 3


@dataclass(frozen=True)
class Detector:
    """Binary classifier for one defect. ``cues`` are its keywords; ``weights`` align with ``_extract_features``."""

    cues: list[str]
    weights: np.ndarray
    intercept: float


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    defects: Mapping[str, Column],
    max_labels: int = 20_000,
) -> dict[str, Detector]:
    """Fit one detector per defect, where each defect is a boolean expression over ``labels_df``.

    Trains on at most ``max_labels`` labelled documents, sampled by a hash of ``doc_id``. Null labels are ignored,
    conflicting labels count as positive, and duplicate IDs are resolved by keeping the lexicographically greatest
    text. A defect with no positive labels is never detected.
    """
    targets = labels_df.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    targets = targets.agg(
        *(F.max(condition).alias(name) for name, condition in defects.items())
    )
    targets = (
        targets.join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    labelled_df = select_id_and_text(docs_df).join(F.broadcast(targets), "doc_id")
    with Workspace() as workspace:
        examples_df = workspace.store(
            labelled_df.groupBy("doc_id", *defects).agg(F.max("text").alias("text"))
        )
        frequencies_df = workspace.store(
            _document_frequencies(examples_df, list(defects))
        )
        keywords = {name: _select_keywords(frequencies_df, name) for name in defects}

        def featurize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                for name, features in zip(
                    keywords, _extract_features(chunk["text"], list(keywords.values()))
                ):
                    defect_column = pa.repeat(name, len(chunk))
                    yield pa.record_batch(
                        {
                            "fault": defect_column,
                            "doc_id": chunk["doc_id"],
                            "has": chunk[name],
                            "row": list(features),
                        }
                    )

        features_df = examples_df.mapInArrow(
            featurize_batches,
            "fault string, doc_id long, has boolean, row array<double>",
        )
        training_data = (
            features_df.filter(F.col("has").isNotNull()).toArrow().sort_by("doc_id")
        )
    return {
        name: Detector(
            keywords[name],
            *_fit_logistic_regression(training_data.filter(pc.field("fault") == name)),
        )
        for name in defects
    }


def predict(texts_df: DataFrame, detectors: Mapping[str, Detector]) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with one probability column per defect."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            scored = chunk.drop_columns("text")
            feature_matrices = _extract_features(
                chunk["text"], [detector.cues for detector in detectors.values()]
            )
            for (name, detector), features in zip(detectors.items(), feature_matrices):
                scored = scored.append_column(
                    name, _sigmoid(features @ detector.weights + detector.intercept)
                )
            yield scored

    return texts_df.mapInArrow(
        score_batches,
        texts_df.drop("text").withColumns(dict.fromkeys(detectors, F.lit(0.0))).schema,
    )


def _extract_features(
    texts: pa.Array, keyword_lists: list[list[str]]
) -> Iterator[np.ndarray]:
    """Yield a feature matrix per keyword list, one row per text. Only the last two features depend on the list."""
    words = Words.split(texts).plain()
    char_counts = character_counts(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    doc_indices, word_ids, _ = words.distinct()
    is_repeat = np.append(
        False, (np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)
    )[: len(words.ids)]
    smoothed_counts = words.counts + _PADDING
    text_stats = np.column_stack(
        [
            char_counts / (char_counts.sum(axis=1, keepdims=True) + _PADDING),
            words.per_text(is_repeat) / smoothed_counts,
            words.per_text(word_lengths <= 3) / smoothed_counts,
            words.per_text(word_lengths >= 20) / smoothed_counts,
            np.log(np.bincount(doc_indices, minlength=len(texts)) + _PADDING)
            / np.log(smoothed_counts),
        ]
    )
    stems = _stem_words(words.vocabulary)
    for keywords in keyword_lists:
        matches_word, matches_stem = (
            pc.is_in(terms, pa.array(keywords, pa.string()))
            for terms in (words.vocabulary, stems)
        )
        is_keyword = pc.or_(matches_word, matches_stem).to_numpy(zero_copy_only=False)
        distinct_hits = np.bincount(
            doc_indices[is_keyword[word_ids]], minlength=len(texts)
        )
        yield np.column_stack(
            [
                text_stats,
                np.sqrt(words.per_text(is_keyword[words.ids]) / smoothed_counts),
                distinct_hits / (distinct_hits + 2),
            ]
        )


def _stem_words(words: pa.Array) -> pa.Array:
    """Stem words to a fixed-length prefix so that rare inflected forms are counted together."""
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LENGTH), "", "-"
    )


def _deduplicate_examples(examples_df: DataFrame, defects: list[str]) -> DataFrame:
    """Drop likely near-duplicates by minimum shingle hash so that their rare words are not selected as keywords."""

    def add_minhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words.split(chunk["text"])
            hashes_per_doc = np.split(words.hashes(), np.cumsum(words.counts)[:-1])
            minhashes = [
                window_hashes(hashes, min(len(hashes), 3)).min()
                for hashes in hashes_per_doc
            ]
            yield chunk.append_column(
                "family", np.array(minhashes, np.uint64).view(np.int64)
            )

    hashed_df = examples_df.mapInArrow(
        add_minhash, examples_df.withColumn("family", F.lit(0).cast("long")).schema
    )
    return hashed_df.groupBy("family", *defects).agg(F.max("text").alias("text"))


def _document_frequencies(examples_df: DataFrame, defects: list[str]) -> DataFrame:
    """Count, per defect, the labelled and the positive documents that contain each ``word`` or stem.

    The row with an empty ``word`` holds the totals across all documents.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words.split(chunk["text"]).plain()
            terms = pa.concat_arrays(
                [words.vocabulary, _stem_words(words.vocabulary)]
            ).dictionary_encode()
            word_and_stem_ids = (
                terms.indices.to_numpy().reshape(2, -1).T[words.ids].ravel()
            )
            words = Words(terms.dictionary, word_and_stem_ids, 2 * words.counts)
            doc_indices, term_ids, _ = words.distinct()
            columns = {
                "word": pa.concat_arrays(
                    [words.vocabulary, pa.array([""], words.vocabulary.type)]
                )
            }
            for name in defects:
                for prefix, mask in (
                    ("labelled", chunk[name].is_valid()),
                    ("faulty", chunk[name].fill_null(False)),
                ):
                    mask = mask.to_numpy(zero_copy_only=False)
                    doc_counts = np.bincount(
                        term_ids[mask[doc_indices]], minlength=len(words.vocabulary)
                    )
                    columns[f"{prefix}_{name}"] = np.append(doc_counts, mask.sum())
            yield pa.record_batch(columns)

    count_columns = [
        f"{prefix}_{name}" for name in defects for prefix in ("labelled", "faulty")
    ]
    schema = ", ".join(["word string", *(f"{column} long" for column in count_columns)])
    partial_counts_df = _deduplicate_examples(examples_df, defects).mapInArrow(
        count_documents, schema
    )
    return partial_counts_df.groupBy("word").agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )


def _select_keywords(frequencies_df: DataFrame, defect: str) -> list[str]:
    labelled_count = F.col(f"labelled_{defect}")
    positive_count = F.col(f"faulty_{defect}")
    base_rate = (
        frequencies_df.filter(F.col("word") == "")
        .agg(F.try_divide(F.sum(positive_count), F.sum(labelled_count)))
        .first()[0]
    )
    if base_rate in (None, 0, 1):
        return []
    z_score = F.try_divide(
        positive_count - base_rate * labelled_count,
        F.sqrt(labelled_count * base_rate * (1 - base_rate)),
    )
    is_keyword = (positive_count >= _MIN_KEYWORD_DOC_FREQUENCY) & (
        positive_count >= (1 + base_rate) / 2 * labelled_count
    )
    is_keyword &= z_score >= _MIN_KEYWORD_SIGNIFICANCE
    candidates_df = frequencies_df.filter(is_keyword).select(
        "word", z_score.alias("significance")
    )
    return [
        row.word
        for row in candidates_df.orderBy(F.desc("significance"), "word")
        .limit(_MAX_KEYWORDS)
        .collect()
    ]


def _fit_logistic_regression(examples: pa.Table) -> tuple[np.ndarray, float]:
    """Fit a ridge logistic regression on standardised features using Newton's method."""
    labels = examples["has"].to_numpy().astype(float)
    if len(np.unique(labels)) < 2:
        num_features = next(_extract_features(pa.array([""]), [[]])).shape[1]
        return np.zeros(num_features), np.log(
            (labels.sum() + 0.01) / (len(labels) - labels.sum() + 1)
        )
    features = pc.list_flatten(examples["row"]).to_numpy().reshape(len(labels), -1)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
    penalty = np.append(np.full(len(mean), _RIDGE_PENALTY), 1e-6)
    weights = np.zeros(len(penalty))
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + np.diag(penalty)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probabilities) - penalty * weights
        )
        weights += step / max(np.abs(step).max(), 1)
    return weights[:-1] / scale, weights[-1] - weights[:-1] @ (mean / scale)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
