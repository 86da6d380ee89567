"""Detect benchmark contamination in training documents using approximate word-level matching.

An item that allows ``k`` word edits is split into ``k + 1`` segments. By the pigeonhole principle, every match
contains at least one unchanged segment. Tasks look up the segments by hash in each document, then compute the exact
edit distance around each hit with the bit-parallel algorithm of Myers (1999). Document text is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import (
    broadcast_if_small,
    document_key,
    stored,
    exclude_documents,
)
from lendlake.llm.text import Words, chunks, counts_to_offsets, window_hashes

_MATCH_FIELDS = ("item_id", "item_words", "distance", "end_word")


@dataclass(frozen=True)
class MatchConfig:
    """Settings for benchmark matching. Words are runs of letters and digits, compared case-insensitively."""

    # Maximum insertions, deletions and substitutions, as a percentage of the item's word count, rounded down.
    error_percent: int = 20
    # Shorter items are skipped because they occur in ordinary text by chance.
    min_item_words: int = 5
    # Target size of the item text in each broadcast block. Larger benchmarks require one corpus scan per block.
    block_bytes: int = 16 * 1024 * 1024

    def __post_init__(self):
        if not 0 <= self.error_percent < 100 or self.min_item_words < 1:
            raise ValueError(
                "error_percent must be from 0 to 99, and min_item_words at least 1"
            )


def find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``).

    ``distance`` is the minimum word-level edit distance between the item and any passage of the document, and
    ``end_word`` is the 1-based position of that passage's last word. Ties go to the earliest passage.

    Null and empty texts never match, and long texts are not truncated. Null IDs are preserved, duplicate rows are
    deduplicated, and other columns are ignored. The result is empty if either input is empty.
    """
    return (
        _find_matches(docs_df, benchmark_df, config)
        .select("doc.doc_id", *_MATCH_FIELDS)
        .distinct()
    )


def flag_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Summarize matches for each row of ``docs_df`` as ``contaminated``, ``item_ids`` and ``min_distance``."""
    match_summary_df = (
        _find_matches(docs_df, benchmark_df, config)
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("distance").alias("min_distance"),
        )
    )
    return (
        docs_df.select(document_key())
        .join(broadcast_if_small(stored(match_summary_df)), "doc", "left")
        .select(
            "doc.doc_id",
            F.col("min_distance").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "min_distance",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs_df`` that ``find_benchmark_matches`` does not match, keeping all columns."""
    return exclude_documents(docs_df, _find_matches(docs_df, benchmark_df, config))


def find_best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the first such span's end offset.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best_match = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best_match = min(best_match, (distance, end))
    return best_match


class _PieceIndex:
    """Word hashes for a block of benchmark items, with their segments indexed by length and hash."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        words = Words.split(items["text"].combine_chunks()).plain()
        self.item_ids = items["item_id"].to_pylist()
        self.hashes = words.hashes()
        self.starts = counts_to_offsets(words.counts)
        self.budgets = words.counts * config.error_percent // 100

        segment_counts = np.where(
            words.counts >= config.min_item_words, self.budgets + 1, 0
        )
        item_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)
        segment_indices = (
            np.arange(len(item_indices))
            - counts_to_offsets(segment_counts)[item_indices]
        )
        segment_starts, segment_ends = (
            (segment_indices + offset)
            * words.counts[item_indices]
            // segment_counts[item_indices]
            for offset in (0, 1)
        )
        self.pieces = {}
        for length in np.unique(segment_ends - segment_starts).tolist():
            mask = segment_ends - segment_starts == length
            hashes = window_hashes(self.hashes, length)[
                self.starts[item_indices[mask]] + segment_starts[mask]
            ]
            self.pieces[length] = pd.DataFrame(
                {
                    "hash": hashes,
                    "item": item_indices[mask],
                    "first": segment_starts[mask],
                }
            )

    def search(self, words: Words) -> Iterator[tuple[int, int | None, int, int, int]]:
        """Yield the document index and the ``_MATCH_FIELDS`` values for each item found in a document."""
        hashes = words.hashes()
        doc_offsets = counts_to_offsets(words.counts)
        for (doc_index, item_index), candidate_starts in self._guesses(
            hashes, words.owners
        ).items():
            pattern = self.hashes[
                self.starts[item_index] : self.starts[item_index + 1]
            ].tolist()
            max_edits = self.budgets[item_index]
            matches = []
            for span_start, span_end in _merge_overlapping_spans(
                sorted(candidate_starts), max_edits, len(pattern) + max_edits
            ):
                span_start = max(span_start, doc_offsets[doc_index])
                span_end = min(span_end, doc_offsets[doc_index + 1])
                distance, match_end = find_best_match(
                    pattern, hashes[span_start:span_end].tolist()
                )
                matches.append(
                    (distance, span_start + match_end - doc_offsets[doc_index])
                )
            if min(matches)[0] <= max_edits:
                yield doc_index, self.item_ids[item_index], len(pattern), *min(matches)

    def _guesses(
        self, hashes: np.ndarray, doc_indices: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return the candidate start offsets implied by exact segment hits, keyed by document and item index."""
        candidate_starts = defaultdict(set)
        for length, segments in self.pieces.items():
            windows = pd.Series(window_hashes(hashes, length), name="hash")
            hits = (
                windows[windows.isin(segments["hash"])]
                .reset_index()
                .merge(segments, on="hash")
            )
            for position, item_index, segment_start in zip(
                hits["index"], hits["item"], hits["first"]
            ):
                if doc_indices[position] == doc_indices[position + length - 1]:
                    candidate_starts[doc_indices[position], item_index].add(
                        position - segment_start
                    )
        return candidate_starts


def _merge_overlapping_spans(
    positions: list[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield the spans around sorted positions, merging overlaps so that no word is verified twice."""
    first_position = positions[0]
    for position, next_position in pairwise([*positions, math.inf]):
        if next_position - before > position + after:
            yield first_position - before, position + after
            first_position = next_position


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    texts_df = docs_df.where(F.col("text").isNotNull()).select(document_key(), "text")
    items_df = (
        benchmark_df.where(F.col("text").isNotNull())
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )
    num_blocks = math.ceil(
        (items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1)
        / config.block_bytes
    )
    item_block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
    block_matches = [
        _match_block(texts_df, items_df.where(item_block_id == block_id), config)
        for block_id in range(num_blocks)
    ]
    return reduce(DataFrame.unionByName, block_matches)


def _match_block(
    texts_df: DataFrame, items_df: DataFrame, config: MatchConfig
) -> DataFrame:
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(
        _PieceIndex(items_df.toArrow(), config)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            if matches := list(
                broadcast_index.value.search(Words.split(chunk["text"]).plain())
            ):
                doc_indices, *match_columns = (
                    pa.array(column, pa.int64()) for column in zip(*matches)
                )
                yield pa.record_batch(
                    {
                        "doc": chunk["doc"].take(doc_indices),
                        **dict(zip(_MATCH_FIELDS, match_columns)),
                    }
                )

    schema = texts_df.select(
        "doc", *(F.lit(None).cast("long").alias(name) for name in _MATCH_FIELDS)
    ).schema
    matches_df = stored(texts_df.mapInArrow(search_batches, schema))
    broadcast_index.unpersist()
    return matches_df
