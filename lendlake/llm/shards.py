"""Vectorized counts and joins on integer keys, for cases where one row per key would be too expensive.

A *piece* is a row that holds named arrays of 64-bit numbers. A corpus is a DataFrame of pieces called blocks, and a
table is a DataFrame of pieces called shards. Both stay distributed: a task holds one block or shard at a time.
"""

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Arrays = dict[str, np.ndarray]

_PIECE_SCHEMA = "owner long, sender long, data binary"
# Sentinel sender for a block's or shard's own data, so that it sorts before every message sent to it.
_SELF_SENDER = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MERGE_ROWS = 1_000_000
# By default, the Parquet writer would buffer 100 pieces in memory before its first size check.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


@dataclass(frozen=True)
class ShardLayout:
    """Hash partitioning of keys into shards. Keys with the same ``key // span`` are co-located."""

    shards: int
    span: int = 1

    def deal(self, keys: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
        """Partition the keys, returning (shard id, key indices) for each non-empty shard."""
        shard_ids = (
            (keys // self.span).view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(32)
        ) % np.uint64(self.shards)
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        sizes = np.bincount(shard_ids.view(np.int64))
        return zip(
            np.flatnonzero(sizes).tolist(), np.split(order, np.cumsum(sizes[sizes > 0]))
        )


def saved(
    pieces_df: DataFrame, store_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize pieces with small Parquet row groups, so that they are written and read a few at a time."""
    conf = pieces_df.sparkSession.conf
    original_conf = {key: conf.get(key, None) for key in _LARGE_ROW_PARQUET_OPTIONS}
    try:
        for key, value in _LARGE_ROW_PARQUET_OPTIONS.items():
            conf.set(key, value)
        return store_fn(pieces_df)
    finally:
        for key, value in original_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def build_blocks(
    df: DataFrame, build_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Arrays]]
) -> DataFrame:
    """Build blocks with ``build_fn`` and assign each an id. Materialize them before use to keep the ids stable."""
    blocks_df = df.mapInArrow(
        lambda batches: _serialize_pieces(
            (0, _SELF_SENDER, block) for block in build_fn(batches)
        ),
        _PIECE_SCHEMA,
    )
    return blocks_df.withColumn("owner", F.monotonically_increasing_id())


def pieces_to_rows(
    pieces_df: DataFrame, columns_fn: Callable[[int, Arrays], dict], schema: str
) -> DataFrame:
    """Expand pieces into regular rows by applying ``columns_fn`` to each piece's id and arrays."""

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owner, _, arrays in _deserialize_pieces(batches):
            yield pa.record_batch(columns_fn(owner, arrays))

    return pieces_df.mapInArrow(convert_batches, schema)


def sum_counts_by_key(
    pieces_df: DataFrame, count_fn: Callable[[int, Arrays], Arrays], layout: ShardLayout
) -> DataFrame:
    """Sum ``count`` by ``key`` into shards sorted by key. Any other arrays must depend only on the key."""

    def partition_counts(owner: int, arrays: Arrays) -> Iterator[tuple]:
        partial_counts = _merge_counts([count_fn(owner, arrays)])
        for shard_id, indices in layout.deal(partial_counts["key"]):
            yield shard_id, owner, {
                name: values[indices] for name, values in partial_counts.items()
            }

    def reduce_counts(shard_id: int, messages: Iterator[tuple]) -> Iterator[tuple]:
        partials, n_pending = [], 0
        for _, _, partial in messages:
            partials.append(partial)
            n_pending += len(partial["key"])
            if n_pending > max(_MERGE_ROWS, len(partials[0]["key"])):
                partials, n_pending = [_merge_counts(partials)], 0
        yield shard_id, _SELF_SENDER, _merge_counts(partials)

    return _map_by_owner(_flat_map_pieces(pieces_df, partition_counts), reduce_counts)


def lookup_join(
    pieces_df: DataFrame,
    keys_fn: Callable[[Arrays], np.ndarray],
    lookup_df: DataFrame,
    layout: ShardLayout,
    lookup_factory: Callable[[int, Arrays], Callable[[np.ndarray], Arrays]],
    combine_fn: Callable[[Arrays, Arrays], Arrays],
) -> DataFrame:
    """Join each piece's keys to a sharded lookup table, and replace the piece with ``combine_fn(arrays, results)``.

    ``lookup_factory`` builds the lookup function for a shard. Keys whose shard is missing get zeros. Each piece
    deduplicates its keys before requesting them, so hot keys do not cause skew.
    """

    def send_requests(owner: int, arrays: Arrays) -> Iterator[tuple]:
        keys = np.sort(keys_fn(arrays))
        keys = keys[run_starts(keys)]
        for shard_id, indices in layout.deal(keys):
            yield shard_id, owner, {"key": keys[indices]}

    def serve_requests(shard_id: int, messages: Iterator[tuple]) -> Iterator[tuple]:
        _, first_sender, arrays = next(messages)
        if first_sender == _SELF_SENDER:
            lookup_fn = lookup_factory(shard_id, arrays)
            for _, sender, request in messages:
                yield sender, shard_id, lookup_fn(request["key"])

    def merge_responses(owner: int, messages: Iterator[tuple]) -> Iterator[tuple]:
        _, _, arrays = next(messages)
        keys, inverse = _unique_with_inverse(keys_fn(arrays))
        indices_by_shard = dict(layout.deal(keys))
        results = defaultdict(lambda: np.zeros(len(inverse), np.int64))
        for _, shard_id, response in messages:
            for name, values in response.items():
                if name not in results:
                    results[name] = np.zeros(len(keys), values.dtype)
                results[name][indices_by_shard[shard_id]] = values
        for name in results:
            results[name] = results[name][inverse]
        yield owner, _SELF_SENDER, combine_fn(arrays, results)

    responses_df = _map_by_owner(
        lookup_df.unionByName(_flat_map_pieces(pieces_df, send_requests)),
        serve_requests,
    )
    return _map_by_owner(pieces_df.unionByName(responses_df), merge_responses)


def map_pieces(
    pieces_df: DataFrame, transform_fn: Callable[[Arrays], Arrays]
) -> DataFrame:
    """Apply ``transform_fn`` to each piece without a shuffle."""
    return _flat_map_pieces(
        pieces_df, lambda owner, arrays: [(owner, _SELF_SENDER, transform_fn(arrays))]
    )


def lookup_values(
    keys: np.ndarray, sorted_keys: np.ndarray, **columns: np.ndarray
) -> Arrays:
    """Return the column values for each key, or zero for keys missing from ``sorted_keys``."""
    if not len(sorted_keys):
        return {
            name: np.zeros(len(keys), values.dtype) for name, values in columns.items()
        }
    indices = np.searchsorted(sorted_keys[:-1], keys)
    is_match = sorted_keys[indices] == keys
    return {
        name: np.where(is_match, values[indices], 0) for name, values in columns.items()
    }


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    When a key and its index fit in one integer, sorting the packed values is faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.view(np.uint64).max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    keys, order = _sort_with_indices(keys)
    starts = run_starts(keys)
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    return keys[starts], inverse


def _merge_counts(partials: list[Arrays]) -> Arrays:
    arrays = {
        name: np.concatenate([partial[name] for partial in partials])
        for name in partials[0]
    }
    keys, order = _sort_with_indices(arrays["key"])
    starts = run_starts(keys)
    counts = np.add.reduceat(arrays.pop("count")[order], starts)
    first_indices = order[starts]
    return {name: values[first_indices] for name, values in arrays.items()} | {
        "count": counts
    }


def _flat_map_pieces(
    pieces_df: DataFrame, map_fn: Callable[[int, Arrays], Iterable[tuple]]
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_pieces(
            piece
            for owner, _, arrays in _deserialize_pieces(batches)
            for piece in map_fn(owner, arrays)
        )

    return pieces_df.mapInArrow(map_partition, _PIECE_SCHEMA)


def _map_by_owner(
    pieces_df: DataFrame, map_fn: Callable[[int, Iterator[tuple]], Iterable[tuple]]
) -> DataFrame:
    """Group pieces by owner and stream each group through ``map_fn``, sorted by sender."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_deserialize_pieces(batches), itemgetter(0))
        return _serialize_pieces(
            piece for owner, messages in groups for piece in map_fn(owner, messages)
        )

    return (
        pieces_df.repartition("owner")
        .sortWithinPartitions("owner", "sender")
        .mapInArrow(map_partition, _PIECE_SCHEMA)
    )


def _deserialize_pieces(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, Arrays]]:
    for batch in batches:
        for owner, sender, data in zip(
            batch["owner"].to_pylist(), batch["sender"].to_pylist(), batch["data"]
        ):
            yield owner, sender, {
                name: _unpack_array(*packed)
                for name, packed in pickle.loads(data.as_buffer()).items()
            }


def _serialize_pieces(
    pieces: Iterable[tuple[int, int, Arrays]],
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(dict(zip(("owner", "sender", "data"), zip(*rows))))

    rows, buffered_bytes = [], 0
    for owner, sender, arrays in pieces:
        data = pickle.dumps(
            {name: _pack_array(values) for name, values in arrays.items()}
        )
        rows.append((owner, sender, data))
        buffered_bytes += len(data)
        if buffered_bytes > 1024 * 1024:
            yield to_record_batch(rows)
            rows, buffered_bytes = [], 0
            pa.default_memory_pool().release_unused()
    if rows:
        yield to_record_batch(rows)


def _pack_array(values: np.ndarray) -> tuple[str, int, int, bytes]:
    """Compress an array as byte planes (byte stream split), which compress far better than whole values."""
    width = (int(values.view(np.uint64).max(initial=1)).bit_length() + 7) // 8
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T)
    return (
        values.dtype.str,
        len(values),
        width,
        pa.compress(planes.ravel(), "zstd", asbytes=True),
    )


def _unpack_array(dtype: str, length: int, width: int, data: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(data, width * length, "zstd", asbytes=True), np.uint8
    )
    values = np.zeros(8 * length, np.uint8)
    for byte_idx, plane in enumerate(planes.reshape(width, length)):
        values[byte_idx::8] = plane
    return values.view(dtype)
