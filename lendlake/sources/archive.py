"""Restore archived files and rows unchanged so that batch loads and streams can be replayed."""

import gzip
import os
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources.filesystem import FileSystem
from lendlake.sources.landing import resolve_arrow_path
from lendlake.sources.scratch import ship_package

# (file name, content, modification time in microseconds or None if unknown)
_File = tuple[str, bytes, int | None]


def split_by_time(df: DataFrame, time_column: str, num_slices: int) -> list[DataFrame]:
    """Split rows into roughly equal slices by a non-null timestamp, oldest first. Ties stay in the same slice."""
    micros = F.unix_micros(time_column)
    quantiles = [index / num_slices for index in range(1, num_slices)]
    split_points = (
        df.agg(F.percentile_approx(micros, quantiles)).first()[0] if quantiles else None
    )
    bounds = [-(2**63), *sorted(set(split_points or [])), 2**63 - 1]
    return [
        df.filter((micros > low) & (micros <= high)) for low, high in pairwise(bounds)
    ]


def restore_card_files(files: DataFrame, stage: str) -> None:
    """Write each ``file_text`` to a new stage as a gzip file named ``file_name``.

    ``modified_at`` can only be restored on a mounted file system. To use the exact archived times on any storage
    backend, pass the archive to the load jobs as their ``card_arrivals`` table.
    """

    def iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[_File]:
        for batch in batches:
            for name, text, mtime_micros in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                yield name, gzip.compress(text.encode(), 1), mtime_micros

    _write(
        files.select(
            "file_name", "file_text", F.unix_micros("modified_at").alias("micros")
        ),
        stage,
        iter_files,
    )


def restore_feed_lines(lines: DataFrame, folder: str) -> None:
    """Write each ``line_text`` to a file named ``feed_file`` in a new folder.

    Each task writes its partition to its own subfolders, so a very large file is restored as
    several parts with the same name instead of being written by a single task.
    """

    def iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[_File]:
        for batch_index, batch in enumerate(batches):
            part_dir = f"part-{TaskContext.get().partitionId():06d}-{batch_index:06d}"
            sorted_rows = sorted(zip(*(column.to_pylist() for column in batch.columns)))
            for name, rows in groupby(sorted_rows, key=lambda row: row[0]):
                content = "".join(f"{text}\n" for _, _, text in rows).encode()
                yield f"{part_dir}/{name}", (
                    gzip.compress(content, 1) if name.endswith(".gz") else content
                ), None

    _write(lines.select("feed_file", "line_id", "line_text"), folder, iter_files)


def restore_files(files: DataFrame, folder: str) -> None:
    """Write each binary ``content`` to a new folder under its ``file_name``."""

    def iter_files(batches: Iterator[pa.RecordBatch]) -> Iterator[_File]:
        for batch in batches:
            for name, content in zip(*(column.to_pylist() for column in batch.columns)):
                yield name, content, None

    _write(files.select("file_name", "content"), folder, iter_files)


def _write(
    df: DataFrame,
    folder: str,
    iter_files: Callable[[Iterator[pa.RecordBatch]], Iterator[_File]],
) -> None:
    """Write files directly from tasks, since Spark's writers generate their own file names. Retries are idempotent."""
    hadoop_fs = FileSystem(df.sparkSession, folder)
    if hadoop_fs.exists(folder):
        raise FileExistsError(
            f"{folder} exists, and restoring into it could overwrite files"
        )
    hadoop_fs.make_folder(folder)
    folder = hadoop_fs.qualified(folder)
    ship_package(df.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = resolve_arrow_path(folder)
        for name, content, mtime_micros in iter_files(batches):
            if ".." in name.split("/"):
                raise ValueError(f"the archived name {name!r} leads out of the folder")
            parent = f"{base_path}/{name}".rpartition("/")[0]
            temp_path = f"{parent}/.attempt-{TaskContext.get().taskAttemptId()}"
            arrow_fs.create_dir(parent)
            with arrow_fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            if mtime_micros is not None and arrow_fs.type_name == "local":
                os.utime(temp_path, ns=(mtime_micros * 1000, mtime_micros * 1000))
            arrow_fs.move(temp_path, f"{base_path}/{name}")
        yield from ()

    df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
