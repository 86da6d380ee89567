"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Writer option that disables the _SUCCESS marker, for output whose completion is tracked elsewhere.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class FileSystem:
    """Wrapper around the Hadoop file system for a path. Use for metadata and small files, never for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._fs.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        """Rename a file or folder. Return False if the target already exists."""
        return not self.exists(target) and self._fs.rename(
            self._path(source), self._path(target)
        )

    def remove(self, path: str) -> None:
        """Delete a folder recursively. Use only on folders that the caller created during this run."""
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path(path))


def literal(path: str) -> str:
    """The path with its glob characters escaped, for Spark's readers."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def path_of(uri: str) -> str:
    """Convert a percent-encoded file URI reported by Spark to a qualified path."""
    return unquote(uri).replace(":///", ":/", 1)


def source_file_name() -> Column:
    """Return a column with the base name of each row's source file. Requires a file-based source."""
    return _decode_uri(F.col("_metadata.file_name"))


def source_file_path() -> Column:
    """Return a column with the qualified path of each row's source file. Requires a file-based source."""
    return _decode_uri(F.replace("_metadata.file_path", F.lit(":///"), F.lit(":/")))


def _decode_uri(uri: Column) -> Column:
    return F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
