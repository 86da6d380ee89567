"""Scratch storage for intermediate results that is shared by all executors and survives executor loss."""

import atexit
import io
import shutil
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.filesystem import NO_SUCCESS_FILE, FileSystem, literal

_PACKAGE_SHIPPED_TO = weakref.WeakSet()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder below ``spark.checkpoint.dir``. It is removed when the application ends."""
    folder = _generate_unique_path(spark, prefix)
    filesystem = FileSystem(spark, folder)
    filesystem.make_folder(folder)
    filesystem.remove_at_exit(folder)
    return filesystem.qualified(folder)


def _generate_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{_get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a temporary folder for local mode, without modifying the caller's Spark configuration."""
    folder = tempfile.mkdtemp(prefix="lendlake-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{folder}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so Python workers can import it even if it is not installed there."""
    if spark.sparkContext in _PACKAGE_SHIPPED_TO:
        return
    package_path = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    # A package running from an archive has already been distributed with --py-files.
    if package_path.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_path.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_path.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = f"{create_scratch_folder(spark, 'code')}/{package_path.name}-{uuid.uuid4().hex}.zip"
        FileSystem(spark, zip_path).write_bytes(zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
    _PACKAGE_SHIPPED_TO.add(spark.sparkContext)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    This truncates the lineage like a checkpoint, computes the rows only once, and gives the optimizer
    exact size statistics and column pruning.
    """
    return _materialize_to_parquet(
        rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but as a context manager that deletes the scratch files on exit."""
    folder = _generate_unique_path(rows.sparkSession, "step")
    try:
        yield _materialize_to_parquet(rows, folder)
    finally:
        FileSystem(rows.sparkSession, folder).remove(folder)


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.options(**NO_SUCCESS_FILE).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(folder))


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
