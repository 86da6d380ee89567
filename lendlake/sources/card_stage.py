"""Read and write the card stage: a folder of plain or gzip files, each containing one JSON array of card records."""

import gzip
import io
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from functools import partial
from itertools import batched, islice
from typing import TextIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.schemas import CARD_OBJECT_TYPE, PAYLOAD_FIELDS
from lendlake.sources.json_arrays import iter_array_elements
from lendlake.sources.landing import list_files, open_file
from lendlake.sources.parallelism import estimate_num_tasks
from lendlake.sources.scratch import materialize, ship_package

RECORDS_PER_FILE = 10_000
NOT_AN_ARRAY = "not_a_json_array"
REPEATED_KEY = "repeated_key"
VANISHED = "file_vanished"

_ELEMENT_SCHEMA = pa.schema(
    {"file_row": pa.int64(), "raw_json": pa.string(), "reason": pa.string()}
)


def read_records(spark: SparkSession, stage: str) -> DataFrame:
    """Return the ``file_name`` and ``raw_json`` of every array element in a trusted stage, such as an export."""
    files = materialize(list_files(spark, stage))
    num_tasks = estimate_num_tasks(
        spark,
        *files.agg(F.count("*"), F.coalesce(F.sum("size_bytes"), F.lit(0))).first(),
    )
    elements = split_arrays(files.select("file_name", "path").repartition(num_tasks))
    return elements.filter(F.col("file_row").isNotNull()).select(
        "file_name", "raw_json"
    )


def split_arrays(files: DataFrame) -> DataFrame:
    """Explode each file's top-level array into one row per element, with its ``file_row`` and original ``raw_json``.

    Files are read from the ``path`` or ``content`` column; other columns are passed through. Elements with duplicate
    keys are flagged in ``reason``. A file with no elements yields one row with a null ``file_row``, and with a
    ``reason`` unless the file is an empty array.

    Spark's built-in readers are unsuitable here: they skip empty files and names that start with ``_`` or ``.``, the
    variant parser rejects a whole file if one element has a duplicate key, ``from_json`` converts amounts via doubles,
    and a corrupt gzip file fails the task.
    """
    source_col, open_source = (
        ("content", pa.BufferReader)
        if "content" in files.columns
        else ("path", open_file)
    )

    def explode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements = (
                (file_index, *element)
                for file_index, file in enumerate(batch[source_col])
                for element in _iter_validated_elements(
                    partial(open_source, file.as_py())
                )
            )
            for rows in batched(elements, RECORDS_PER_FILE):
                file_indices, *columns = zip(*rows)
                metadata = batch.drop_columns(source_col).take(list(file_indices))
                parsed = pa.record_batch(columns, _ELEMENT_SCHEMA)
                yield pa.record_batch(
                    metadata.columns + parsed.columns,
                    metadata.column_names + parsed.column_names,
                )

    ship_package(files.sparkSession)
    schema = (
        files.drop(source_col)
        .schema.add("file_row", "long")
        .add("raw_json", "string")
        .add("reason", "string")
    )
    return files.mapInArrow(explode_files, schema)


def _iter_validated_elements(
    opener: Callable[[], pa.NativeFile],
) -> Iterator[tuple[int | None, str | None, str | None]]:
    """Validate a file, then yield ``(file_row, raw_json, reason)`` for each element.

    Corruption anywhere, even at the end, rejects the whole file. Large files are read twice to limit memory use.
    """
    try:
        with _open_text(opener) as text:
            elements = iter_array_elements(text)
            head = list(islice(elements, RECORDS_PER_FILE))
            num_remaining = sum(1 for _ in elements)
    except (
        ValueError,
        EOFError,
        gzip.BadGzipFile,
        zlib.error,
        FileNotFoundError,
    ) as error:
        yield None, None, (
            VANISHED if isinstance(error, FileNotFoundError) else NOT_AN_ARRAY
        )
        return
    if not head:
        yield None, None, None
    with _open_text(opener) if num_remaining else nullcontext() as text:
        for position, (element, has_dup_key) in enumerate(
            iter_array_elements(text) if num_remaining else head, 1
        ):
            yield position, element, REPEATED_KEY if has_dup_key else None


@contextmanager
def _open_text(opener: Callable[[], pa.NativeFile]) -> Iterator[TextIO]:
    with opener() as raw_file:
        is_gzip = raw_file.read_at(2, 0) == b"\x1f\x8b"
        raw_file.seek(0)
        yield io.TextIOWrapper(
            gzip.GzipFile(fileobj=raw_file) if is_gzip else raw_file,
            "utf-8-sig",
            newline="",
        )


def write_arrays(
    transactions: DataFrame, stage: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Append transactions to a stage as uniquely named gzip files in the source format.

    Each task splits its own partition into files, which avoids a shuffle and holds at most one file in memory.
    """
    if records_per_file < 1:
        raise ValueError("records_per_file must be at least 1")
    sections: dict[str, list] = {}
    for field in PAYLOAD_FIELDS:
        section, key = field.path.split(".")
        sections.setdefault(section, []).append(F.col(field.column).alias(key))
    record = F.struct(
        F.lit(CARD_OBJECT_TYPE).alias("object"),
        *[F.struct(*cols).alias(name) for name, cols in sections.items()],
    )
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    }

    def to_json_array(records: list[str]) -> pa.RecordBatch:
        numbered_records = (
            f'{{"element":{position},{text[1:]}'
            for position, text in enumerate(records, 1)
        )
        return pa.record_batch({"text": ["[" + ",\n".join(numbered_records) + "]"]})

    def chunk_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = []
        for batch in batches:
            records += batch["record"].to_pylist()
            while len(records) > records_per_file:
                yield to_json_array(records[:records_per_file])
                del records[:records_per_file]
        # Spark writes a file for partition 0 even if it is empty, and that file must also be a valid JSON array.
        if records or TaskContext.get().partitionId() == 0:
            yield to_json_array(records)

    arrays = transactions.select(F.to_json(record, options).alias("record")).mapInArrow(
        chunk_records, "text string"
    )
    arrays.write.mode("append").option("maxRecordsPerFile", 1).text(
        stage, compression="gzip"
    )
