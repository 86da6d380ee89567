"""Quality rules that compare each document with a reference profile for its language.

Each text is summarized by two histograms: character classes, and its language's most common words plus one bin for
all other words. A text fails when either histogram's Jensen-Shannon distance from the profile exceeds a
length-adjusted threshold. This detects leftover markup, all-caps text, keyword lists, degenerate repetition and
incorrect language tags.

Scoring requires no shuffle. Profiles stay small regardless of corpus size, since language codes have only two or
three letters and each profile has a fixed number of bins.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.frames import select_id_and_text
from lendlake.llm.text import (
    CHARACTER_CLASSES,
    Words,
    character_counts,
    chunks,
    window_hashes,
)

_UNKNOWN_LANGUAGE = "und"
_SHARE_BINS = 1000
_REPEAT_WINDOW = 8
# Characters of the same class occur in runs (e.g. the digits of a number), so several count as one independent sample.
_CHARACTERS_PER_DRAW = 4

_RESULT_SCHEMA = """
    doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, reference_lang string, character_distance double, word_distance double"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Distances use base 2, from 0 for identical histograms to 1 for disjoint ones."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.2
    max_word_distance: float = 0.25
    # Shorter texts have too few samples for a meaningful histogram comparison.
    min_characters_to_compare: int = 80
    min_words_to_compare: int = 40
    # Extra tolerance, as a multiple of the divergence expected from sampling noise alone.
    noise_allowance: float = 1.5
    # A text also fails if the mean of its two divergence-to-limit ratios exceeds this value.
    max_joint_share: float = 0.7


@dataclass(frozen=True)
class LanguageProfile:
    """Reference distributions for a language. The last ``word_shares`` entry covers all words not in ``common_words``."""

    character_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def fit_language_profiles(
    docs: DataFrame, num_common_words: int = 32, min_documents: int = 5
) -> dict[str, LanguageProfile]:
    """Fit a profile for each ``lang`` with at least ``min_documents`` non-blank texts, using all of those texts.

    Character shares are medians across documents and common words are ranked by document frequency, so a minority of
    low-quality documents, however long, does not skew them. Regional tags such as ``en-GB`` map to their base language.
    """
    texts_df = _with_language(docs).filter(
        (F.col("lang") != _UNKNOWN_LANGUAGE) & F.col("text").rlike(r"\S")
    )
    char_shares = defaultdict(lambda: np.zeros(len(CHARACTER_CLASSES)))
    for row in (
        _median_character_shares(texts_df)
        .filter(F.col("documents") >= min_documents)
        .collect()
    ):
        char_shares[row.lang][row.bin] = row.share
    profiles = {}
    for row in _common_words(texts_df, num_common_words).collect():
        total, *top_words = row.words
        if char_shares[row.lang].any() and top_words:
            counts = np.array([entry.occurrences for entry in top_words])
            profiles[row.lang] = LanguageProfile(
                char_shares[row.lang] / char_shares[row.lang].sum(),
                [entry.word for entry in top_words],
                np.append(counts, total.occurrences - counts.sum()) / total.occurrences,
            )
    return dict(sorted(profiles.items()))


def apply_rules(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return a pass/fail result, with counts and distances, for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``base_failed`` flags texts with too few words or too many words inside repeated 8-word windows. ``kept`` is false
    for those texts and for texts too far from their profile. A distance is null if the text is too short to compare.

    Null text is treated as empty and fails. A text whose language is null or has no profile is compared with the
    nearest profile, with ties broken by name. If there are no profiles, only the base rules apply. Long texts are not
    truncated, duplicate rows and null ids each get a result, other columns are ignored, and empty input returns no rows.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(dict(profiles))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words = Words.split(chunk["text"])
            base_counts = _base_counts(chunk["text"], words)
            base_failed = words.counts < thresholds.min_words
            base_failed |= (
                100 * base_counts["n_repeat_words"]
                > thresholds.max_repeat_percent * words.counts
            )
            is_divergent, distances = _compare_to_profiles(
                chunk, words.plain(), broadcast_profiles.value, thresholds
            )
            flags = {"base_failed": base_failed, "kept": ~base_failed & ~is_divergent}
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], **base_counts, **flags, **distances}
            )

    return _with_language(docs).mapInArrow(score_batches, _RESULT_SCHEMA)


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of ``counts`` and the ``expected`` distribution."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(np.maximum(divergence, 0))


def _with_language(docs: DataFrame) -> DataFrame:
    lang_code = F.regexp_extract(
        F.lower(F.trim("lang")), r"\A([a-z]{2,3})(?:[-_]|\z)", 1
    )
    return select_id_and_text(
        docs,
        F.when(lang_code != "", lang_code).otherwise(_UNKNOWN_LANGUAGE).alias("lang"),
    )


def _median_character_shares(texts_df: DataFrame) -> DataFrame:
    """Compute the median share of each character class per language.

    Shares are quantized first, so each median uses a bounded histogram instead of all of a language's rows.
    """

    def quantize_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            counts = character_counts(chunk["text"])
            quantized = np.rint(
                np.sqrt(counts / counts.sum(axis=1, keepdims=True)) * _SHARE_BINS
            )
            rows, bins = np.indices(counts.shape).reshape(2, -1)
            yield pa.record_batch(
                {
                    "lang": chunk["lang"].take(rows),
                    "bin": bins,
                    "step": quantized.ravel(),
                }
            )

    histogram_df = (
        texts_df.mapInArrow(quantize_shares, "lang string, bin long, step double")
        .groupBy("lang", "bin", "step")
        .count()
    )
    median_share = F.pow(F.percentile("step", 0.5, F.col("count")) / _SHARE_BINS, 2)
    return histogram_df.groupBy("lang", "bin").agg(
        median_share.alias("share"), F.sum("count").alias("documents")
    )


def _common_words(texts_df: DataFrame, top_n: int) -> DataFrame:
    """Return each language's top words by document frequency, preceded by an empty-string entry holding the total."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            for lang in chunk["lang"].unique():
                words = Words.split(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang))
                ).plain()
                vocab_size = len(words.vocabulary)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, vocab_size + 1),
                        "word": pa.concat_arrays(
                            [words.vocabulary, pa.array([""], words.vocabulary.type)]
                        ),
                        "documents": np.append(
                            np.bincount(words.distinct()[1], minlength=vocab_size),
                            len(words.counts),
                        ),
                        "occurrences": np.append(
                            np.bincount(words.ids, minlength=vocab_size), len(words.ids)
                        ),
                    }
                )

    partial_counts_df = texts_df.mapInArrow(
        count_words, "lang string, word string, documents long, occurrences long"
    )
    totals_df = (
        partial_counts_df.groupBy("lang", "word").sum().toDF(*partial_counts_df.columns)
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("documents"), "word")
    )
    top_words_df = totals_df.withColumn("rank", rank).filter(F.col("rank") <= top_n + 1)
    return top_words_df.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "occurrences"))).alias(
            "words"
        )
    )


def _compare_to_profiles(
    chunk: pa.RecordBatch,
    words: Words,
    profiles: Mapping[str, LanguageProfile],
    thresholds: QualityThresholds,
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return a mask of texts that exceed the divergence limits, plus each text's reference language and distances."""
    char_counts = character_counts(chunk["text"])
    lang_tags = chunk["lang"].to_numpy(zero_copy_only=False)
    has_no_profile = np.array([tag not in profiles for tag in lang_tags])
    reference_langs = np.full(len(chunk), None)
    distances = np.full((2, len(chunk)), np.inf)
    num_bins = np.ones((2, len(chunk)))
    for lang, profile in profiles.items():
        is_candidate = (lang_tags == lang) | has_no_profile
        if not is_candidate.any():
            continue
        candidate_distances = np.stack(
            [
                jensen_shannon_distance(char_counts, profile.character_shares),
                jensen_shannon_distance(
                    _word_histograms(words, profile.common_words), profile.word_shares
                ),
            ]
        )
        is_closer = is_candidate & (
            candidate_distances.sum(axis=0) < distances.sum(axis=0)
        )
        reference_langs[is_closer], distances[:, is_closer] = (
            lang,
            candidate_distances[:, is_closer],
        )
        num_bins[:, is_closer] = [
            [len(profile.character_shares)],
            [len(profile.word_shares)],
        ]

    lengths = np.stack([char_counts.sum(axis=1), words.counts])
    is_comparable = np.isfinite(distances) & (
        lengths
        >= [[thresholds.min_characters_to_compare], [thresholds.min_words_to_compare]]
    )
    # Expected divergence between a sample of size n and the distribution it was drawn from.
    sampling_noise = (num_bins - 1) / (
        8 * np.log(2) * np.maximum(lengths / [[_CHARACTERS_PER_DRAW], [1]], 1)
    )
    limits = (
        np.square([[thresholds.max_character_distance], [thresholds.max_word_distance]])
        + thresholds.noise_allowance * sampling_noise
    )
    limit_ratios = np.where(is_comparable, distances**2 / limits, 0)
    return (limit_ratios > 1).any(axis=0) | (
        limit_ratios.mean(axis=0) > thresholds.max_joint_share
    ), {
        "reference_lang": pa.array(reference_langs, pa.string()),
        "character_distance": pa.array(distances[0], mask=~is_comparable[0]),
        "word_distance": pa.array(distances[1], mask=~is_comparable[1]),
    }


def _word_histograms(words: Words, common_words: list[str]) -> np.ndarray:
    num_bins = len(common_words) + 1
    bins = (
        pc.index_in(words.vocabulary, pa.array(common_words, pa.string()))
        .fill_null(len(common_words))
        .to_numpy()
    )
    return np.bincount(
        words.owners * num_bins + bins[words.ids],
        minlength=len(words.counts) * num_bins,
    ).reshape(-1, num_bins)


def _base_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    symbol_counts = pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]").to_numpy()
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        "n_symbols": words.per_text(symbol_counts[words.ids]),
        "n_dup_lines": np.array(
            [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ),
        "n_repeat_words": words.per_text(_in_repeated_window(words)),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words inside an n-gram window that occurs more than once in the same text."""
    hashes = window_hashes(words.hashes(), _REPEAT_WINDOW)
    starts = np.flatnonzero(
        words.owners[: len(hashes)] == words.owners[_REPEAT_WINDOW - 1 :]
    )
    _, inverse, occurrences = np.unique(
        hashes[starts] + words.owners[starts].astype(np.uint64),
        return_inverse=True,
        return_counts=True,
    )
    repeated_starts = starts[occurrences[inverse] > 1]
    mask = np.zeros(len(words.ids), bool)
    for offset in range(_REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask
