"""Test sequence packing against a sequential deficit round-robin scheduler and the reference tokenizer."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendlake.llm.packing import (
    CREDITS_PER_TOKEN,
    Schedule,
    assemble_windows,
    pack_documents,
)
from lendlake.llm.queries import tokenizer_file
from lendlake.llm.tokenization import Encoder, encoder_for
from tests.llm.corpus import make_documents_df, generate_text, collect_records
from tests.support import collect_sorted_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    " ",
    "　",
    "\x85",
    "\x1c",
    ".",
    ",",
    "'s",
    "'",
    "ab",
    "Z",
    "é",
    "中",
    "😀",
    "12",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(tokenizer_file()).with_name(request.param).read_text(encoding="utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    ids, counts = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 30), min_size=1), st.floats(0.05, 1)),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 20),
)
def test_closed_form_schedule_matches_sequential_scheduler(queues, window_size):
    totals = [sum(lengths) for lengths, _ in queues]
    schedule = Schedule.for_weights(
        totals, [weight for _, weight in queues], window_size
    )
    deficits = [0] * len(queues)
    positions = [[] for _ in queues]
    emitted = 0
    while emitted < sum(totals):
        for queue, total in enumerate(totals):
            deficits[queue] += schedule.quanta[queue]
            while (
                deficits[queue] >= CREDITS_PER_TOKEN and len(positions[queue]) < total
            ):
                positions[queue].append(emitted)
                deficits[queue], emitted = (
                    deficits[queue] - CREDITS_PER_TOKEN,
                    emitted + 1,
                )

    runs = [
        (queue, sum(lengths[:index]), length)
        for queue, (lengths, _) in enumerate(queues)
        for index, length in enumerate(lengths)
    ]
    _, lengths, starts = schedule.cut(*np.array(runs).T)
    assert [
        position
        for start, length in zip(starts, lengths)
        for position in range(start, start + length)
    ] == sum(positions, [])
    assert (lengths > 0).all() and (starts % window_size + lengths <= window_size).all()


def get_window_mixtures(segments):
    windows = defaultdict(Counter)
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        assert segment["offset"] == windows[segment["sequence_id"]].total()
        windows[segment["sequence_id"]][segment["source"]] += segment["length"]
    assert list(windows) == list(range(len(windows)))
    return list(windows.values())


def test_windows_match_target_mixture_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 5 + doc_id), "en", "abc"[doc_id % 3])
            for doc_id in range(90)
        ],
    )
    packed_df, repartitioned_packed_df = (
        pack_documents(df, tokenizer_file(), 100, {"a": 0.505})
        for df in (docs, docs.repartition(7))
    )
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        repartitioned_packed_df
    )
    *windows, _ = get_window_mixtures(collect_records(packed_df))
    assert {window.total() for window in windows} == {100}
    *all_source_windows, _ = [window for window in windows if window["a"]]
    assert all(
        abs(window["a"] - 50.5) <= 2 and abs(window["b"] - window["c"]) <= 2
        for window in all_source_windows
    )
    assert sum(window["a"] for window in all_source_windows) == pytest.approx(
        50.5 * len(all_source_windows), abs=3
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 30_000), "en", "long"),
        (None, "é 😀", None, None),
        (4, "twice"),
        (4, "twice"),
    ]
    packed_df = pack_documents(make_documents_df(spark, rows), tokenizer_file())
    segments = collect_records(packed_df)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    token_counts = Counter()
    for segment in segments:
        ids = np.frombuffer(segment["ids"], "<u4").tolist()
        assert len(ids) == segment["length"] > 0
        token_counts.update(
            (segment["doc_id"], segment["doc_tokens"], *token)
            for token in enumerate(ids, segment["start"])
        )
    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text, *_ in rows
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    assert len(get_window_mixtures(segments)) == -(-token_counts.total() // 1024)

    stream = b"".join(
        segment["ids"]
        for segment in sorted(
            segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
        )
    )
    windows = [
        ids
        for _, ids in collect_sorted_rows(
            assemble_windows(packed_df), "sequence_id", "ids"
        )
    ]
    assert b"".join(windows) == stream.ljust(4096 * len(windows), b"\0")


def test_worker_encoder_cache_is_cleared_between_jobs(spark):
    def count_encoders(batches):
        for _ in batches:
            yield pa.record_batch({"encoders": [encoder_for.cache_info().currsize]})

    assert collect_records(
        pack_documents(
            make_documents_df(
                spark, [(doc_id, generate_text(doc_id)) for doc_id in range(30)]
            ),
            tokenizer_file(),
        )
    )
    probe_df = spark.range(100, numPartitions=100)
    assert collect_sorted_rows(
        probe_df.mapInArrow(count_encoders, "encoders long").distinct()
    ) == [(0,)]


def test_cache_miss_does_not_copy_word_cache():
    encoder = Encoder(Path(tokenizer_file()).read_text(encoding="utf-8"))
    encoder.encode(pa.array([" ".join(map(str, range(50_000)))]))
    cached_arrays = (encoder._words, encoder._ids)
    bytes_before = pa.total_allocated_bytes()
    encoder.encode(pa.array(["one more"]))
    assert (
        pa.total_allocated_bytes() - bytes_before
        < sum(array.nbytes for array in cached_arrays) / 10
    )


def test_packing_handles_empty_input_and_rejects_invalid_weights(spark):
    assert pack_documents(make_documents_df(spark, []), tokenizer_file()).count() == 0
    with pytest.raises(ValueError):
        pack_documents(
            make_documents_df(spark, []), tokenizer_file(), weights={"a": 0.7, "b": 0.7}
        )
