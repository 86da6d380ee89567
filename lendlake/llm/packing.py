"""Pack documents into training windows that all have the same source mixture.

Each source is a token queue, scheduled by deficit round-robin. Each visit adds the queue's quantum (its target share of
a window) to its deficit and emits as many whole tokens as the deficit covers. The fractional remainder carries over to
the next window. The resulting token stream is split into windows.

After ``r`` rounds a queue has emitted exactly ``floor(r * quantum)`` tokens, capped at its size. Any task can therefore
compute every deficit at any point from the queue totals alone, and deficits carry across partitions as they do across
windows: the result matches a single sequential scheduler, regardless of how the documents are partitioned.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.frames import broadcast_if_small, select_id_and_text, stored
from lendlake.llm.text import chunks, counts_to_offsets
from lendlake.llm.tokenization import encoder_for, release_encoder

# Fixed-point scale: quanta and deficits are integer credits, so rounding errors do not accumulate.
CREDITS_PER_TOKEN = 1 << 16
_DOCUMENTS_PER_BLOCK = 100_000
_MIN_BLOCK_BITS = 8

_PIECE_SCHEMA = """
    doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"""


@dataclass(frozen=True)
class Schedule:
    """Deficit round-robin schedule, defined by queue sizes (``tokens``) and ``quanta`` in credits per round."""

    tokens: np.ndarray
    quanta: np.ndarray
    window: int

    @classmethod
    def for_weights(
        cls, token_counts: list[int], weights: list[float], window: int
    ) -> "Schedule":
        """Build a schedule whose quanta are proportional to ``weights`` and sum to one window.

        Each quantum is at least one credit, so every queue eventually drains.
        """
        boundaries = np.rint(
            np.cumsum(weights) / sum(weights) * window * CREDITS_PER_TOKEN
        ).astype(np.int64)
        return cls(
            np.array(token_counts, np.int64),
            np.maximum(np.diff(boundaries, prepend=0), 1),
            window,
        )

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after the given number of rounds."""
        rounds = np.minimum(
            rounds, self.tokens[queue] * CREDITS_PER_TOKEN // self.quanta[queue] + 1
        )
        return np.minimum(
            rounds * self.quanta[queue] // CREDITS_PER_TOKEN, self.tokens[queue]
        )

    def cut(
        self, queues: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split token spans, each given by queue, offset and length, at queue visit and window boundaries.

        Returns the span index, length and output stream position of each piece, in order.
        """
        quanta = self.quanta[queues]
        bounds = np.stack([offsets, offsets + lengths - 1])
        # A queue with a quantum below one token emits nothing in most rounds, so enumerate its tokens instead.
        is_slow = quanta < CREDITS_PER_TOKEN
        span, steps = _expand_ranges(
            *np.where(is_slow, bounds, _round_index(bounds, quanta))
        )
        rounds = np.where(is_slow[span], _round_index(steps, quanta[span]), steps)
        starts = np.maximum(rounds * quanta[span] // CREDITS_PER_TOKEN, offsets[span])
        sizes = (
            np.minimum(
                (rounds + 1) * quanta[span] // CREDITS_PER_TOKEN,
                (offsets + lengths)[span],
            )
            - starts
        )
        own_queue = queues[span]
        for other_queue in range(len(self.tokens)):
            starts += (other_queue != own_queue) * self.sent(
                other_queue, rounds + (other_queue < own_queue)
            )

        visit, windows = _expand_ranges(
            starts // self.window, (starts + sizes - 1) // self.window
        )
        positions = np.maximum(starts[visit], windows * self.window)
        return (
            span[visit],
            np.minimum((starts + sizes)[visit], (windows + 1) * self.window)
            - positions,
            positions,
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    weights: Mapping[str, float] | None = None,
    end_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``, ``source``) and split them into pieces that fill windows without gaps.

    Each document is encoded as its token ids followed by ``end_id``. A piece has its ``start`` in the document, its
    ``length``, its window's ``sequence_id``, its ``offset`` in that window, and its ``ids`` as little-endian uint32.
    Only the last window can be short. Documents are shuffled within each queue using ``seed``.

    ``weights`` maps sources to their target share of a window. Unweighted sources split the remainder in proportion to
    their token counts, so by default every window has the same mixture as the corpus. Every token is packed exactly
    once, so when a queue is exhausted the others take over its share proportionally. To bound the number of queues, the
    null source and unweighted sources with less than one token per window use a single shared queue.

    A null or empty text yields only ``end_id``, and a long text spans as many windows as needed. Duplicate rows and
    null ids are all packed; equal ids are ordered by content. Other columns are ignored. Empty input yields no rows.
    """
    weights = dict(weights or {})
    if (
        window < 1
        or min(weights.values(), default=1) <= 0
        or sum(weights.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "the window must be positive, and weights must be positive shares that add up to at most 1"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = np.promote_types(
        encoder_for(tokenizer_json).id_type, np.min_scalar_type(end_id)
    )
    release_encoder()
    tokenized = stored(_tokenize(docs, tokenizer_json, end_id, id_type))
    _release_encoders(docs.sparkSession)
    sources, schedule = _plan_schedule(tokenized, window, weights)
    queued = tokenized.join(
        broadcast_if_small(stored(_compute_queue_offsets(tokenized, sources, seed))),
        "row",
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_encoder()
        for chunk in chunks(batches, "ids"):
            doc_lengths = chunk["doc_tokens"].to_numpy()
            rows, lengths, positions = schedule.cut(
                chunk["queue"].to_numpy(), chunk["place"].to_numpy(), doc_lengths
            )
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name].take(rows)
                        for name in ("doc_id", "source", "doc_tokens")
                    },
                    "start": counts_to_offsets(lengths)[:-1]
                    - counts_to_offsets(doc_lengths)[rows],
                    "length": lengths,
                    "sequence_id": positions // window,
                    "offset": positions % window,
                    "ids": _to_binary_array(
                        np.frombuffer(
                            b"".join(chunk["ids"].to_pylist()), id_type
                        ).astype("<u4"),
                        lengths,
                    ),
                }
            )

    return queued.select(
        "doc_id", "source", "doc_tokens", "ids", "queue", "place"
    ).mapInArrow(split_into_pieces, _PIECE_SCHEMA)


def assemble_windows(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble the pieces from ``pack_documents`` into one row per window.

    Each row has ``sequence_id``, ``n_tokens``, ``piece_lengths`` (for masking) and ``ids``. A short window is padded to
    full length unless its own length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded = F.rpad(ids, 4 * length, F.lit(pad_id.to_bytes(4, "little")))
    return windows.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("piece_lengths"),
        padded.alias("ids"),
    )


def _release_encoders(spark: SparkSession) -> None:
    """Release encoders on idle workers. Workers take tasks in rotation, so too few partitions would miss some."""

    def release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoder()
        yield from batches

    num_tasks = 3 * spark.sparkContext.defaultParallelism
    spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
        release, "id long"
    ).collect()


def _tokenize(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_type: np.dtype
) -> DataFrame:
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    texts = select_id_and_text(
        docs,
        F.col("source").cast("string"),
        F.xxhash64("source", "text").alias("content"),
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            ids, counts = encoder_for(tokenizer_broadcast.value).encode(chunk["text"])
            ids_with_eos = _to_binary_array(
                np.insert(ids.astype(id_type), np.cumsum(counts), end_id), counts + 1
            )
            yield chunk.drop_columns("text").append_column(
                "doc_tokens", counts + 1
            ).append_column("ids", ids_with_eos)

    tokenized = texts.mapInArrow(
        encode, "doc_id long, source string, content long, doc_tokens long, ids binary"
    )
    return tokenized.withColumn("row", F.monotonically_increasing_id())


def _plan_schedule(
    tokenized: DataFrame, window: int, weights: dict[str, float]
) -> tuple[list[str], Schedule]:
    """Return the sorted sources that have a dedicated queue, and the schedule. The shared queue is at index 0."""
    total = tokenized.agg(F.sum("doc_tokens")).first()[0] or 1
    sizes = (
        tokenized.filter(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    dedicated = dict(
        sorted(
            sizes.filter(
                (F.col("tokens") >= total / window) | F.col("source").isin(*weights)
            ).collect()
        )
    )
    queue_sizes = {None: total - sum(dedicated.values()), **dedicated}
    unweighted_tokens = sum(
        count for source, count in queue_sizes.items() if source not in weights
    )
    remaining_share = max(1 - sum(weights.get(source, 0) for source in dedicated), 0)
    shares = [
        weights.get(source, remaining_share * count / max(unweighted_tokens, 1))
        for source, count in queue_sizes.items()
    ]
    return list(dedicated), Schedule.for_weights(
        list(queue_sizes.values()), shares, window
    )


def _compute_queue_offsets(
    tokenized: DataFrame, sources: list[str], seed: int
) -> DataFrame:
    """Return the ``queue`` of each ``row`` and its token offset (``place``) within that queue.

    Each queue is split into blocks by the leading bits of the shuffle key. Prefix sums are computed within each block
    and across block totals, so no single task processes a whole source.
    """
    bits = max(
        math.ceil(tokenized.count() / _DOCUMENTS_PER_BLOCK).bit_length(),
        _MIN_BLOCK_BITS,
    )
    shuffle_key = F.xxhash64("doc_id", F.lit(seed))
    queue = F.coalesce(
        F.array_position(F.lit(sources).cast("array<string>"), F.col("source")),
        F.lit(0),
    )
    rows = tokenized.withColumns(
        {
            "queue": queue,
            "draw": shuffle_key,
            "block": F.shiftright(shuffle_key, 64 - bits),
        }
    )

    def sum_preceding_tokens(window_spec):
        return F.sum("doc_tokens").over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("doc_tokens")

    blocks = rows.groupBy("queue", "block").agg(F.sum("doc_tokens").alias("doc_tokens"))
    blocks = blocks.select(
        "queue",
        "block",
        sum_preceding_tokens(Window.partitionBy("queue").orderBy("block")).alias(
            "ahead"
        ),
    )
    offset_in_block = sum_preceding_tokens(
        Window.partitionBy("queue", "block").orderBy("draw", "doc_id", "content", "row")
    )
    return rows.join(blocks, ["queue", "block"]).select(
        "row", "queue", (F.col("ahead") + offset_in_block).alias("place")
    )


def _round_index(offsets: np.ndarray, quanta: np.ndarray) -> np.ndarray:
    """Return the zero-based round in which the token at each queue offset is emitted."""
    return ((offsets + 1) * CREDITS_PER_TOKEN - 1) // quanta


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive ranges into parallel arrays of range indices and values."""
    indices = np.repeat(np.arange(len(starts)), ends - starts + 1)
    return (
        indices,
        np.arange(len(indices))
        + (starts - counts_to_offsets(ends - starts + 1)[:-1])[indices],
    )


def _to_binary_array(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = (counts_to_offsets(counts) * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )
