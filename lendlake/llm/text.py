"""Words, hashes and character classes of a batch of texts, as arrays, for use inside tasks."""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHARACTER_CLASSES = "lower accented foreign upper digit space line_break stop punctuation symbol control".split()
_CHUNK_BYTES = 2 * 1024 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Even slices of a few megabytes of the column, so that a task's arrays stay small. A longer value stays whole."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        total = int(ends.max(initial=0))
        size = total // max(round(total / _CHUNK_BYTES), 1) + 1
        starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()
    # Workers outlive their tasks, and the C library holds on to what NumPy and others have freed until it is asked.
    pa.system_memory_pool().release_unused()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def build_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """The values, cut into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


@dataclass(frozen=True)
class Words:
    """The words of several texts, in order, as ``ids`` into a ``vocabulary``, and how many each text has."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """The runs of anything but ASCII white space."""
        pieces = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(pieces.flatten()), 0)
        words = pieces.flatten().filter(is_word).dictionary_encode()
        owners = pc.list_parent_indices(pieces).filter(is_word).to_numpy()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.bincount(owners, minlength=len(texts)),
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def plain(self) -> "Words":
        """The lower-cased runs of letters and digits. In scripts without spaces each character is a word."""
        spaced = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), r"[^\pL\pM\pN]+", " "
        )
        parts = Words.split(
            pc.replace_substring_regex(
                spaced, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
            )
        )
        ids = (
            build_list_array(parts.ids, parts.counts)
            .take(self.ids)
            .flatten()
            .to_numpy()
        )
        return Words(parts.vocabulary, ids, self.per_text(parts.counts[self.ids]))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        spellings = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )[self.ids]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Add up one whole number or truth value per word for each text."""
        return np.diff(counts_to_offsets(values)[counts_to_offsets(self.counts)])

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text and word id that occur together, and how often."""
        size = max(len(self.vocabulary), 1)
        pairs, occurrences = np.unique(
            self.owners * size + self.ids, return_counts=True
        )
        return pairs // size, pairs % size, occurrences


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbouring hashes."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for place in range(width):
        windows += hashes[place : place + len(windows)]
        windows *= _HASH_MULTIPLIER
        windows ^= windows >> np.uint64(32)
    return windows


def character_counts(texts: pa.Array) -> np.ndarray:
    """For each text, the number of its code points in each of ``CHARACTER_CLASSES``."""
    counts = np.zeros((len(texts), len(CHARACTER_CLASSES)), np.int64)
    for row, text in enumerate(texts.to_pylist()):
        classes = _build_char_class_table().take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
        )
        counts[row] = np.bincount(classes, minlength=len(CHARACTER_CLASSES))
    return counts


@cache
def _build_char_class_table() -> np.ndarray:
    numbers = {name: number for number, name in enumerate(CHARACTER_CLASSES)}
    return np.array(
        [numbers[_classify_char(chr(point))] for point in range(sys.maxunicode + 1)],
        np.uint8,
    )


def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "line_break" if character in "\r\n" else "space"
    if category[0] == "C" or character == "\N{REPLACEMENT CHARACTER}":
        return "control"
    if category in ("Lu", "Lt"):
        return "upper"
    if category[0] in "LM":
        is_latin = unicodedata.name(character, "").startswith(("LATIN", "COMBINING"))
        return "lower" if character.isascii() else "accented" if is_latin else "foreign"
    if category[0] == "N":
        return "digit"
    if character in ".,。，、":
        return "stop"
    return "symbol" if category[0] == "S" or character in "#%&*@\\" else "punctuation"
