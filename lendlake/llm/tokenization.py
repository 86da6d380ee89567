"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lendlake.llm.text import build_list_array, counts_to_offsets

_MAX_CACHE_BYTES = 48 * 1024 * 1024
_WORDS_PER_CALL = 2000
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Encoder:
    """A caching encoder that returns exactly the same ids as the tokenizer, without adding special tokens.

    A plain byte-level tokenizer always has a token boundary between a letter and a following period or comma, and
    before a space that precedes a visible character. Texts are split at these boundaries, and only words missing from
    this process's cache are tokenized. That is several times faster than tokenizing every text, which is the fallback
    for all other kinds of tokenizer.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._starts_word = _build_word_start_mask(json.loads(definition))
        added_tokens = {
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token in added_tokens else token
            )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the token count of each text."""
        if self._starts_word is None:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            ids = pa.array(encoded, self._ids.type)
            return ids.flatten().to_numpy(), pc.list_value_length(
                ids
            ).to_numpy().astype(np.int64)
        words, text_offsets = self._cut(texts)
        encoded_words = words.dictionary_encode()
        ids = self._ids_of(encoded_words.dictionary).take(encoded_words.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[text_offsets]
        ).astype(np.int64)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, keeping leading spaces. Return the words and the offsets that delimit each text."""
        data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        text_starts = counts_to_offsets(pc.binary_length(texts).to_numpy())
        is_start = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_start[space_indices[self._starts_word[data[space_indices + 1]]]] = is_start[
            text_starts
        ] = True
        punctuation_indices = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_start[punctuation_indices[_IS_LETTER[data[punctuation_indices - 1]]]] = True
        word_starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(data)
        )
        return words, np.searchsorted(word_starts, text_starts)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        hit_indices = pc.index_in(self._words, words)
        cached_ids = self._ids.filter(hit_indices.is_valid())
        take_indices = np.full(len(words), -1)
        take_indices[hit_indices.drop_null().to_numpy()] = np.arange(len(cached_ids))
        misses = np.flatnonzero(take_indices < 0)
        prefixes = pc.binary_slice(words.take(misses).cast(pa.binary()), 0, 2)
        has_leading_space = pc.is_in(
            prefixes,
            pa.array(
                [bytes([ord(" "), byte]) for byte in np.flatnonzero(self._starts_word)]
            ),
        )
        has_leading_space = has_leading_space.to_numpy(zero_copy_only=False)
        new_ids = [
            tokenize(words.take(indices[start : start + _WORDS_PER_CALL]))
            for indices, tokenize in (
                (misses[has_leading_space], self._tokenize_joined),
                (misses[~has_leading_space], self._tokenize),
            )
            for start in range(0, len(indices), _WORDS_PER_CALL)
        ]
        misses = misses[np.argsort(~has_leading_space, kind="stable")]
        take_indices[misses] = len(cached_ids) + np.arange(len(misses))
        # Append a chunk to the cache, since concatenating the chunks would temporarily double its memory use.
        if new_ids:
            self._words = pa.chunked_array([*self._words.chunks, words.take(misses)])
            self._ids = pa.chunked_array([*self._ids.chunks, pa.concat_arrays(new_ids)])
        return (
            pa.chunked_array([*cached_ids.chunks, *new_ids], cached_ids.type)
            .combine_chunks()
            .take(take_indices)
        )

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        return build_list_array(
            np.array(encoding.ids, self.id_type),
            np.bincount(encoding.word_ids, minlength=len(words)),
        )

    def _tokenize_joined(self, words: pa.Array) -> pa.ListArray:
        """Tokenize space-prefixed words as one string, which is faster, and map ids back to words by byte offset.

        The leading spaces prevent merges across words.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words.to_pylist())], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.id_type)
        word_starts = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]),
            counts_to_offsets(pc.binary_length(words).to_numpy()),
        )
        return build_list_array(ids, np.diff(word_starts))

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], pa.list_(pa.from_numpy_dtype(self.id_type)))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this process's cached encoder for the JSON contents of a tokenizer file."""
    return Encoder(definition)


def release_encoder() -> None:
    """Free the cached encoder's memory, which a reused worker would otherwise hold through all later jobs."""
    encoder_for.cache_clear()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _build_word_start_mask(definition: dict) -> np.ndarray | None:
    """Return a mask of the byte values for which a preceding space always marks a token boundary.

    Return None if the tokenizer gives no such guarantee.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    crosses_boundaries = any(
        token["lstrip"] or token["rstrip"] or set(" .,") & set(token["content"])
        for token in added_tokens
    )
    has_affixes = any(
        definition["model"].get(affix)
        for affix in ("continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        not is_plain_byte_level
        or crosses_boundaries
        or has_affixes
        or definition["normalizer"]
    ):
        return None
    starts_word = np.arange(256) > ord(" ")
    starts_word[
        [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
    ] = False
    return starts_word
