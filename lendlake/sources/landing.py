"""List and open landing folder files on the executors.

Spark's readers silently skip empty files and names that begin with ``_`` or ``.``, and truncate modification
times to milliseconds. A load has to account for every file, so tasks use Arrow's file systems instead.
"""

import re
from collections.abc import Iterator
from functools import cache
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.filesystem import FileSystem
from lendlake.sources.scratch import ship_package

HIDDEN_PREFIXES = ("_", ".")

# Marker files and folders for in-progress writes, created by Hadoop, Spark and this library.
_MARKER_FILE = re.compile(
    r"_SUCCESS|_(?:common_)?metadata|_(?:started|committed)_\d+|\..+\.crc|.+\._COPYING_|\.attempt-\d+"
)
_WORK_FOLDER = re.compile(r"_temporary|_spark_metadata|(?:_pending|\.spark-staging)-.+")
_ARROW_SCHEMES = {"s3a": "s3"}
_FILES_PER_BATCH = 10_000

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List data files recursively without opening them: ``file_name``, ``path``, ``size_bytes``, ``modified_at``."""
    filesystem = FileSystem(spark, folder)
    if not filesystem.exists(folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    folder = filesystem.qualified(folder)

    def iter_listing_batches(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _ in input_batches:
            for rows in batched(_iter_data_files(folder), _FILES_PER_BATCH):
                yield pa.record_batch(list(zip(*rows)), _LISTING_SCHEMA)

    ship_package(spark)
    schema_ddl = "file_name string, path string, size_bytes long, modified_at timestamp"
    return spark.range(1, numPartitions=1).mapInArrow(iter_listing_batches, schema_ddl)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    scheme, authority, uri_path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    filesystem, root = _get_filesystem(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + uri_path


def open_file(path: str) -> pa.NativeFile:
    filesystem, arrow_path = resolve_arrow_path(path)
    return filesystem.open_input_file(arrow_path)


@cache
def _get_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _iter_data_files(
    path: str, file_info: fs.FileInfo | None = None
) -> Iterator[tuple[str, str, int, int]]:
    filesystem, arrow_path = resolve_arrow_path(path)
    file_info = file_info or filesystem.get_file_info(arrow_path)
    if file_info.is_file and not _MARKER_FILE.fullmatch(file_info.base_name):
        yield file_info.base_name, path, file_info.size, file_info.mtime_ns // 1000
    elif file_info.type == fs.FileType.Directory and not _WORK_FOLDER.fullmatch(
        file_info.base_name
    ):
        for child in filesystem.get_file_info(
            fs.FileSelector(arrow_path, allow_not_found=True)
        ):
            yield from _iter_data_files(f"{path}/{child.base_name}", child)
