"""Pseudonymize PII with realistic surrogates, so that the text stays natural enough to train on.

An entity gets the same surrogate wherever it appears and however it is formatted, which preserves coreference. No two
entities share a surrogate, and no synthetic surrogate equals a real entity in the corpus: joins check the candidates
against each other and against all real values, and those that collide are regenerated.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.entities import GIVEN_NAMES, find_mentions
from lendlake.llm.frames import Workspace, stored
from lendlake.llm.lookalikes import is_listed_name, generate_surrogate, format_surrogate
from lendlake.llm.text import chunks
from lendlake.operators.joins import lookup_join

_MAX_ATTEMPTS = 64
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_RESULT_SCHEMA = (
    "doc_id long, text string, spans array<struct<start: int, end: int, kind: string>>"
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each row of ``docs`` (``doc_id``, ``text``) with PII replaced by surrogates, along with their ``spans``.

    Replaces names, email addresses, phone numbers, card numbers and IBANs with valid check digits, social security
    numbers, IP addresses and secrets. Surrogates depend only on the key and the entities in the corpus. Keep the key
    secret: anyone who has it can test guesses of the original values. Only texts that contain PII are shuffled.

    Texts without mentions, including null and empty ones, are returned unchanged. Long texts are scanned in full.
    Duplicate rows and null ids are preserved. If two entities collide on a surrogate, the one that sorts first keeps
    it. Other columns are ignored, and empty input gives empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with Workspace() as workspace:
        schema = "doc_id long, text string, mentions array<struct<start: int, end: int, kind: string, value: string>>"
        pii_docs = workspace.store(
            texts.mapInArrow(_with_mentions, schema).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        mentions = pii_docs.select("row", F.inline("mentions"))
        mentions_by_row = lookup_join(
            mentions, assign_surrogates(mentions, key, workspace), ["kind", "value"]
        ).groupBy("row")
        edits = mentions_by_row.agg(
            F.sort_array(
                F.collect_list(F.struct("start", "end", "kind", "surrogate"))
            ).alias("edits")
        )
        pseudonymized = stored(
            pii_docs.join(edits, "row")
            .select("doc_id", "text", "edits")
            .mapInArrow(_replace_mentions, _RESULT_SCHEMA)
        )
    return texts.mapInArrow(_keep_docs_without_mentions, _RESULT_SCHEMA).unionByName(
        pseudonymized
    )


def assign_surrogates(
    mentions: DataFrame, key: bytes, workspace: Workspace
) -> DataFrame:
    """Map each distinct ``kind`` and ``value`` to a unique ``surrogate``.

    The mapping contains raw PII, so its lifetime is limited to that of ``workspace``.
    """
    pending = workspace.store(mentions.select("kind", "value").distinct())
    listed_names = [
        name for scripts in GIVEN_NAMES.values() for names in scripts for name in names
    ]
    reserved = pending.select(F.col("value").alias("surrogate"))
    assignments = []
    for attempt in range(_MAX_ATTEMPTS):
        candidates = workspace.store(_generate_candidates(pending, key, attempt))
        synthetic = candidates.filter(
            ~F.col("listed") & ~F.col("surrogate").isin(listed_names)
        )
        synthetic = synthetic.join(reserved, "surrogate", "left_anti")
        by_surrogate = synthetic.unionByName(candidates.filter("listed")).groupBy(
            "surrogate"
        )
        accepted = workspace.store(
            by_surrogate.agg(F.min(F.struct("kind", "value")).alias("entity")).select(
                "entity.*", "surrogate"
            )
        )
        assignments.append(accepted)
        reserved = reserved.unionByName(accepted.select("surrogate"))
        pending = workspace.store(
            pending.join(accepted, ["kind", "value"], "left_anti")
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
    raise RuntimeError(
        "some kind of entity has more distinct values than there are surrogates"
    )


def _generate_candidates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    def add_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch["kind"].to_pylist(), batch["value"].to_pylist()))
            batch = batch.append_column(
                "surrogate",
                pa.array(
                    [generate_surrogate(key, *pair, attempt) for pair in pairs],
                    pa.string(),
                ),
            )
            yield batch.append_column(
                "listed",
                pa.array([is_listed_name(*pair) for pair in pairs], pa.bool_()),
            )

    return entities.mapInArrow(
        add_candidates, "kind string, value string, surrogate string, listed boolean"
    )


def _with_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        mentions_per_doc = find_mentions(chunk["text"])
        mentions_array = pa.array(
            mentions_per_doc,
            pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())])),
        )
        yield chunk.append_column("mentions", mentions_array).filter(
            [bool(mentions) for mentions in mentions_per_doc]
        )


def _keep_docs_without_mentions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        clean_docs = chunk.filter(
            [not mentions for mentions in find_mentions(chunk["text"])]
        )
        yield clean_docs.append_column(
            "spans", pa.array([[]] * len(clean_docs), pa.list_(pa.struct(_SPAN_FIELDS)))
        )


def _replace_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        texts, spans = zip(
            *map(_apply_edits, chunk["text"].to_pylist(), chunk["edits"].to_pylist())
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": texts,
                "spans": pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
            }
        )


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for edit in edits:
        replacement = format_surrogate(
            edit["kind"], edit["surrogate"], text[edit["start"] : edit["end"]]
        )
        parts += [text[input_offset : edit["start"]], replacement]
        output_offset += edit["start"] - input_offset + len(replacement)
        spans.append((output_offset - len(replacement), output_offset, edit["kind"]))
        input_offset = edit["end"]
    return "".join([*parts, text[input_offset:]]), spans
