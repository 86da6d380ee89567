"""Read and write the credit stage: Parquet batches whose column names are the uppercased credit record keys."""

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.calendar import floor_div
from lendlake.schemas import CREDIT_FIELDS
from lendlake.sources.filesystem import literal, source_file_path
from lendlake.sources.landing import HIDDEN_PREFIXES, open_file
from lendlake.sources.parallelism import build_small_files_session

BATCH_SIZE = 10_000
SOURCE_PATH = "_source_path"

# By default, Spark resolves loan_amount as LOAN_AMOUNT and rejects the nanosecond timestamps that pandas writes.
_RAW_READ_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}
# A Parquet file ends with a 4-byte footer length and a 4-byte magic number.
_TRAILER_BYTES = 8
_COLUMNS = [field.path.upper() for field in CREDIT_FIELDS]


def write_batches(
    records: DataFrame, folder: str, batch_size: int = BATCH_SIZE
) -> None:
    """Append credit records to a folder as uniquely named Snappy Parquet files of at most ``batch_size`` rows."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    serialized_df = records.withColumn("customer", F.to_json("customer"))
    staged_df = serialized_df.select(
        *[F.col(field.column).alias(field.path.upper()) for field in CREDIT_FIELDS]
    )
    writer = staged_df.write.mode("append").option("maxRecordsPerFile", batch_size)
    writer.option("parquet.enable.dictionary", False).parquet(
        folder, compression="snappy"
    )


def with_layouts(files: DataFrame, read_through: bool = False) -> DataFrame:
    """Add a ``layout`` column with the schema fingerprint of each ``path``, or null if the file is unreadable.

    Only footers are read by default. Set ``read_through`` to also scan the row data for corruption.
    """

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _get_schema_fingerprint(path, read_through)
                for path in batch["path"].to_pylist()
            ]
            yield batch.append_column("layout", pa.array(fingerprints, pa.string()))

    return files.mapInArrow(
        add_fingerprints, files.withColumn("layout", F.lit(None).cast("string")).schema
    )


def _get_schema_fingerprint(path: str, read_through: bool) -> str | None:
    """Return the schema hash followed by the nanosecond timestamp column names, or None if the file is unreadable."""
    try:
        content = _read_parquet_bytes(path, whole=read_through)
    except FileNotFoundError:
        return None
    # Parse separately from reading, so that a storage error fails the load instead of being treated as a corrupt file.
    try:
        file = pq.ParquetFile(pa.BufferReader(content))
        if read_through:
            file.scan_contents()
    except (pa.ArrowException, OSError):
        return None
    schema = file.schema_arrow
    ns_cols = [
        f.name
        for f in schema
        if f.name in _COLUMNS and pa.types.is_timestamp(f.type) and f.type.unit == "ns"
    ]
    ns_cols = [
        column.path
        for column in file.schema
        if column.path in ns_cols and column.physical_type == "INT64"
    ]
    return " ".join(
        [
            hashlib.sha256(
                str(list(zip(schema.names, schema.types))).encode()
            ).hexdigest(),
            *ns_cols,
        ]
    )


def _read_parquet_bytes(path: str, whole: bool) -> bytes:
    """Read a whole Parquet file or only its footer. Return empty bytes for hidden files, which Spark silently skips."""
    if path.rpartition("/")[2].startswith(HIDDEN_PREFIXES):
        return b""
    with open_file(path) as file:
        size = file.size()
        if whole or size < _TRAILER_BYTES:
            return file.read()
        footer_size = min(
            int.from_bytes(file.read_at(4, size - _TRAILER_BYTES), "little")
            + _TRAILER_BYTES,
            size,
        )
        return file.read_at(footer_size, size - footer_size)


def read_layouts(
    spark: SparkSession, files: pa.Table
) -> tuple[list[DataFrame], list[str]]:
    """Return one DataFrame per ``layout``, preserving column names and types, and the list of unreadable paths.

    Producers infer types per batch, so a column can be an integer in one file and a double in the next. A single
    scan cannot handle this schema drift.
    """
    session = build_small_files_session(spark, _RAW_READ_SETTINGS)
    paths_by_layout = defaultdict(list)
    for layout, path in zip(files["layout"].to_pylist(), files["path"].to_pylist()):
        paths_by_layout[layout].append(path)
    dfs = []
    unreadable_paths = paths_by_layout.pop(None, [])
    for layout, paths in paths_by_layout.items():
        try:
            df = session.read.parquet(*map(literal, paths)).withColumn(
                SOURCE_PATH, source_file_path()
            )
        except AnalysisException:
            unreadable_paths += paths
        else:
            timestamp_cols = {
                name: F.timestamp_micros(floor_div(F.col(name), 1000))
                for name in layout.split()[1:]
            }
            dfs.append(df.withColumns(timestamp_cols))
    return (
        dfs or [session.range(0).select(F.lit("").alias(SOURCE_PATH))],
        unreadable_paths,
    )
