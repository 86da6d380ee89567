"""Versioned Parquet tables with atomic commits.

Spark cannot update Parquet in place, and an overwrite exposes partial data to readers. Every change is therefore
written to a hidden folder and committed by renaming that folder to the next version number. A small manifest inside
it records which earlier folders still belong to the table and which batches have been applied.

This requires a file system with atomic folder renames. Appends may run concurrently, while any other write
fails if another writer commits first. Files from earlier runs are never deleted here; ``superseded_files`` lists
the ones that can be removed.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.operators.joins import lookup_join
from lendlake.sources.filesystem import NO_SUCCESS_FILE, FileSystem, literal, path_of
from lendlake.sources.parallelism import repartition_small_table

_MANIFEST = "_manifest.json"
# Replacement rows are stored in this hidden subfolder of their version, so streams do not read them as appends.
_REPLACING = "_replacing"
# At this limit, overlays are compacted before another is added, which bounds the size of the read-time join.
_MAX_OVERLAYS = 500

_APPEND = "append"
_OVERLAY = "overlay"
_REWRITE = "rewrite"

Transformation = Callable[[DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a version first. No part of this write is visible, and it is safe to retry."""


class BatchId(NamedTuple):
    """Identifies a writer's batch. A table skips batches it has already applied, so replays are idempotent."""

    writer: str
    batch: int


@dataclass(frozen=True)
class _Manifest:
    """Metadata for a table version, which consists of the ``kept`` paths plus all appends from version ``first`` on.

    Rows from the versions in ``overlays`` supersede all older rows with the same ``overlay_key``.
    """

    version: int = 0
    first: int = 1
    kept: list[str] = field(default_factory=list)
    overlays: list[int] = field(default_factory=list)
    overlay_key: str = ""
    partition_by: str = ""
    schema: dict | None = None
    marks: dict[str, int] = field(default_factory=dict)
    properties: dict[str, str | int] = field(default_factory=dict)
    write_id: str = ""

    def followed_by(
        self, batch_id: BatchId | None, properties: dict, **updates
    ) -> "_Manifest":
        last_batches = (
            {**self.marks, batch_id.writer: batch_id.batch} if batch_id else self.marks
        )
        return replace(
            self,
            version=self.version + 1,
            marks=last_batches,
            properties=self.properties | properties,
            **updates,
        )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _row_version() -> Column:
    """Return the version that wrote each scanned row, or 0 for external data registered with ``adopt``."""
    version = F.regexp_extract(
        "_metadata.file_path", rf"/v([0-9]{{10}})/(?:{_REPLACING}/[^/]+/)?[^/]+\z", 1
    )
    return F.coalesce(version.try_cast("long"), F.lit(0))


class Table:
    """A versioned Parquet table whose readers always see a consistent snapshot.

    With a declared ``schema``, writes are conformed to it by column name, missing columns become null, and the table
    reads as empty before the first write. Without one, the table takes its schema from the data that overwrites it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.qualified(path)
        self._declared = schema
        self._latest = _Manifest()
        self._written_here: list[str] = []

    @property
    def version(self) -> int:
        """The number of commits so far; 0 for a table that was never written."""
        return self._current().version

    @property
    def properties(self) -> dict[str, str | int]:
        """Settings that are stored with the table, such as its masking policies."""
        return dict(self._current().properties)

    def exists(self) -> bool:
        """Return whether a dataset, even an empty one, was ever written or registered with ``adopt``."""
        return self._current().schema is not None

    def last_batch(self, writer: str) -> int:
        """Return the writer's last committed batch number, or -1 if there is none."""
        return self._current().marks.get(writer, -1)

    def has(self, batch_id: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been applied."""
        return (
            batch_id is not None and self.last_batch(batch_id.writer) >= batch_id.batch
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later commits do not affect the returned DataFrame."""
        manifest = self._current() if version is None else self._manifest(version)
        return self._live(manifest, self._paths(manifest))

    def appended_after(self, version: int, until: int | None = None) -> DataFrame:
        """Return the rows appended after ``version``, as originally written."""
        end_version = self.version if until is None else until
        return self._scan(map(self._folder, range(version + 1, end_version + 1)))

    def stream(
        self,
        base_version: int,
        include_snapshot: bool = True,
        session: SparkSession | None = None,
    ) -> DataFrame:
        """Stream the rows appended after ``base_version``, preceded by its snapshot if ``include_snapshot`` is true.

        Micro-batches contain whole appends, in order. Later updates and deletes are not part of the stream.
        """
        manifest = (
            self._manifest(base_version)
            if include_snapshot
            else _Manifest(first=base_version + 1)
        )
        if any(
            set("\\*?[]{}") & set(path) for path in (self.path, *self._kept(manifest))
        ):
            raise ValueError(
                f"Spark's file source would repeat rows of {self.path}: a path has glob characters"
            )
        if manifest.overlays:
            raise ValueError(
                f"fold the overlays of {self.path} before a stream starts from its rows"
            )
        reader = (session or self.spark).readStream.schema(self._schema())
        appended_df = reader.parquet(f"{literal(self.path)}/v*").filter(
            _row_version() >= manifest.first
        )
        # A file source accepts a single folder or glob, so build one glob per parent folder of the retained paths.
        names_by_parent = defaultdict(list)
        for path in self._kept(manifest):
            parent, _, name = path.rpartition("/")
            names_by_parent[parent].append(literal(name))
        retained_dfs = [
            reader.parquet(f"{literal(parent)}/{{{','.join(names)}}}")
            for parent, names in names_by_parent.items()
        ]
        return reduce(DataFrame.unionByName, retained_dfs, appended_df)

    def adopt(self, path: str) -> None:
        """Register external Parquet data as the first version of a new table. The data is never copied or modified."""
        current = self._current()
        if current.version:
            raise ValueError(f"{self.path} has rows of its own already")
        schema = self._declared or self.spark.read.parquet(literal(path)).schema
        self._publish(
            replace(
                current,
                kept=[FileSystem(self.spark, path).qualified(path)],
                schema=schema.jsonValue(),
            )
        )

    def append(
        self, rows: DataFrame, batch_id: BatchId | None = None, **properties: str | int
    ) -> None:
        """Atomically append the rows and set the given table properties."""
        if not self.has(batch_id):
            self._publish(self._current(), rows, batch_id, _APPEND, properties)

    def replace(
        self, rows: DataFrame, batch_id: BatchId | None = None, **properties: str | int
    ) -> None:
        """Overwrite the table and set the given properties. The rows may be derived from the table itself."""
        if not self.has(batch_id):
            self._publish(
                replace(self._current(), kept=[], schema=None),
                rows,
                batch_id,
                _REWRITE,
                properties,
            )

    def overlay(
        self,
        build_updates: Transformation,
        key: str,
        batch_id: BatchId | None = None,
        needed: Transformation = _identity,
    ) -> None:
        """Upsert by ``key``, using merge-on-read, the rows that ``build_updates`` derives from the table.

        The key is a SQL expression; each update supersedes all older rows with its key, and null keys match nothing.
        Only the new rows are written, however scattered the old ones are. Readers filter those out with a join until
        the next ``rewrite`` compacts the overlays. ``needed`` may drop rows that ``build_updates`` ignores before that join.
        """
        if self.has(batch_id):
            return
        current = self._current()
        if current.overlays and (
            current.overlay_key != key or len(current.overlays) >= _MAX_OVERLAYS
        ):
            self.fold()
            current = self._current()
        updates_df = build_updates(self._live(current, self._paths(current), needed))
        self._publish(replace(current, overlay_key=key), updates_df, batch_id, _OVERLAY)

    def fold(self) -> None:
        """Compact the overlays by rewriting folders with superseded rows, so that reads no longer need a join."""
        if self._current().overlays:
            self.rewrite(lambda rows: rows.limit(0), lambda rows: rows)

    def rewrite(
        self,
        filter_affected: Transformation,
        transform: Transformation,
        batch_id: BatchId | None = None,
        partition_by: str = "",
    ) -> None:
        """Rewrite only the folders that contain affected rows (copy-on-write), and compact all overlays.

        ``filter_affected`` receives the table with ``_folder`` and ``_file_size`` columns and returns the rows that may
        change. ``transform`` receives all rows in the matching folders and returns their replacements. Once
        ``partition_by`` is set to a SQL expression, this and later rewrites are partitioned by it.
        """
        if self.has(batch_id):
            return
        current = self._current()
        paths = self._paths(current)
        affected_paths = self._touched(current, filter_affected) if paths else []
        rewritten_df = transform(
            repartition_small_table(
                self._live(current, affected_paths), enough_splits=2
            )
        )
        retained_paths = sorted(
            map(self._relative, set(paths).difference(affected_paths))
        )
        base = replace(
            current,
            kept=retained_paths,
            partition_by=partition_by or current.partition_by,
        )
        self._publish(base, rewritten_df, batch_id, _REWRITE)

    def set_property(self, key: str, value: str) -> None:
        """Set a table property without changing any data."""
        self._publish(self._current(), properties={key: value})

    def superseded_files(self) -> list[str]:
        """List table-owned files referenced only by earlier versions. They still contain deleted and replaced values."""
        version = self.version
        active_files = set(self.read().inputFiles())
        folders = [self._folder(number) for number in range(1, version + 1)]
        replacement_folders = filter(
            self._files.exists, (f"{folder}/{_REPLACING}" for folder in folders)
        )
        all_versions_df = self._scan(
            [
                *folders,
                *(
                    f"{folder}/{name}"
                    for folder in replacement_folders
                    for name in self._files.names_in(folder)
                ),
            ]
        )
        return sorted(
            path_of(uri)
            for uri in all_versions_df.inputFiles()
            if uri not in active_files
        )

    def purge(self) -> None:
        """Delete superseded files written by this instance. DataFrames that read those older versions will then fail."""
        active_paths = set(self._paths(self._current()))
        for path in self._written_here:
            if path not in active_paths and path.rpartition("/")[0] not in active_paths:
                self._files.remove(path)
        self._written_here = list(filter(self._files.exists, self._written_here))

    def _overlay(self, version: int) -> str:
        return f"{self._folder(version)}/{_REPLACING}/rows"

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def _relative(self, path: str) -> str:
        """Make table-owned paths relative to the table root, so that the table can be moved."""
        return path.replace(f"{self.path}/", "./", 1)

    def _current(self) -> _Manifest:
        """Return the latest manifest, using exponential search to avoid listing a long version history."""
        version, step = self._latest.version, 1
        while step:
            if self._files.exists(self._folder(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._latest.version:
            self._latest = self._manifest(version)
        return self._latest

    def _manifest(self, version: int) -> _Manifest:
        if not version:
            return _Manifest()
        return _Manifest(
            **json.loads(self._files.read_text(f"{self._folder(version)}/{_MANIFEST}"))
        )

    def _kept(self, manifest: _Manifest) -> list[str]:
        return [
            self.path + path[1:] if path.startswith("./") else path
            for path in manifest.kept
        ]

    def _paths(self, manifest: _Manifest) -> list[str]:
        versions = range(manifest.first, manifest.version + 1)
        return self._kept(manifest) + [
            (self._overlay if v in manifest.overlays else self._folder)(v)
            for v in versions
        ]

    def _touched(
        self, manifest: _Manifest, filter_affected: Transformation
    ) -> list[str]:
        """Return the paths with affected or superseded rows, plus all overlays. External data counts as one path."""
        paths = self._paths(manifest)
        metadata = F.col("_metadata")
        folder = F.left(
            metadata["file_path"],
            F.length(metadata["file_path"]) - F.length(metadata["file_name"]) - 1,
        )
        scan_df = self._scan(paths).withColumns(
            {"_folder": folder, "_file_size": metadata["file_size"]}
        )
        folders_df = filter_affected(scan_df).select("_folder")
        if manifest.overlays:
            keyed_df = scan_df.withColumn("_key", F.expr(manifest.overlay_key))
            folders_df = folders_df.union(
                lookup_join(
                    keyed_df, self._latest_overlays(manifest), ["_key"], "left_semi"
                ).select("_folder")
            )
        folders = {path_of(uri) for (uri,) in folders_df.distinct().collect()}.union(
            map(self._overlay, manifest.overlays)
        )
        affects_external = not folders.issubset(paths)
        return [
            path
            for path in paths
            if path in folders or affects_external and path == self._relative(path)
        ]

    def _live(
        self, manifest: _Manifest, paths: list[str], needed: Transformation = _identity
    ) -> DataFrame:
        """Read the given paths of a version, excluding rows superseded by an overlay."""
        if not manifest.overlays:
            return self._scan(paths)
        since_first_overlay = set(
            self._paths(replace(manifest, kept=[], first=manifest.overlays[0]))
        )
        since_last_overlay = set(
            self._paths(replace(manifest, kept=[], first=manifest.overlays[-1]))
        )
        base_df = self._scan(path for path in paths if path not in since_first_overlay)
        intermediate_paths = (since_first_overlay - since_last_overlay).intersection(
            paths
        )
        live_df = self._unless_replaced(needed(base_df), F.lit(0), manifest)
        if intermediate_paths:
            live_df = live_df.unionByName(
                self._unless_replaced(
                    self._scan(sorted(intermediate_paths)), _row_version(), manifest
                )
            )
        return live_df.unionByName(
            self._scan(sorted(since_last_overlay.intersection(paths)))
        )

    def _unless_replaced(
        self, rows: DataFrame, row_version: Column, manifest: _Manifest
    ) -> DataFrame:
        keyed_df = rows.withColumns(
            {"_key": F.expr(manifest.overlay_key), "_written_in": row_version}
        )
        is_live = F.col("_replaced_in").isNull() | (
            F.col("_replaced_in") <= F.col("_written_in")
        )
        return (
            lookup_join(keyed_df, self._latest_overlays(manifest), ["_key"])
            .filter(is_live)
            .select(*rows.columns)
        )

    def _latest_overlays(self, manifest: _Manifest) -> DataFrame:
        overlays_df = self._scan(map(self._overlay, manifest.overlays))
        row_version = (
            _row_version()
            if len(manifest.overlays) > 1
            else F.lit(manifest.overlays[0])
        )
        keys_df = overlays_df.select(
            F.expr(manifest.overlay_key).alias("_key"), row_version.alias("version")
        )
        return keys_df.groupBy("_key").agg(F.max("version").alias("_replaced_in"))

    def _schema(self) -> StructType:
        if self._declared:
            return self._declared
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromJson(self._current().schema)

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        patterns = [literal(path) for path in paths]
        if patterns:
            return self.spark.read.schema(self._schema()).parquet(*patterns)
        return self.spark.range(0).select().to(self._schema().toNullable()).limit(0)

    def _publish(
        self,
        base: _Manifest,
        rows: DataFrame | None = None,
        batch_id: BatchId | None = None,
        mode: str = "",
        properties: dict | None = None,
    ) -> None:
        """Commit the next version after ``base``. A rewrite replaces everything except the ``base.kept`` paths."""
        manifest_updates, written_paths = {"write_id": uuid.uuid4().hex}, []
        pending_path = f"{self.path}/_pending-{manifest_updates['write_id']}"
        version = base.version + 1
        try:
            if rows is not None:
                schema = self._declared or (
                    StructType.fromJson(base.schema) if base.schema else rows.schema
                )
                written_paths = self._write(
                    rows.to(schema.toNullable()), pending_path, mode, base.partition_by
                )
                manifest_updates["schema"] = schema.jsonValue()
            if mode == _OVERLAY:
                manifest_updates["overlays"] = [*base.overlays, version]
            elif mode == _REWRITE:
                folders = [
                    self._relative(f"{self._folder(version)}/{name}")
                    for name in written_paths
                ]
                manifest_updates |= {
                    "kept": base.kept + folders,
                    "first": version + 1,
                    "overlays": [],
                }
            while not self._claim_version(
                pending_path,
                base.followed_by(batch_id, properties or {}, **manifest_updates),
            ):
                # An append can be retried on top of a concurrent commit; a change to existing rows cannot.
                if (
                    mode != _APPEND
                    or self.has(batch_id)
                    or self.version == base.version
                    or not self._files.exists(pending_path)
                ):
                    raise ConcurrentWriteError(
                        f"could not publish version {base.version + 1} of {self.path}"
                    )
                base = self._current()
        except BaseException:
            self._files.remove(pending_path)
            raise
        self._written_here += [
            f"{self._folder(base.version + 1)}/{name}" for name in written_paths
        ]

    def _write(
        self, rows: DataFrame, folder: str, mode: str, partition_by: str
    ) -> list[str]:
        """Write a version's rows and return the relative paths of the resulting files or subfolders."""
        if mode == _APPEND:
            rows.write.options(**NO_SUCCESS_FILE).parquet(folder)
            return [
                name
                for name in self._files.names_in(folder)
                if name.endswith(".parquet")
            ]
        replacement_folder = f"{folder}/{_REPLACING}"
        if mode == _REWRITE and partition_by:
            partitioned_df = rows.withColumn("part", F.expr(partition_by)).hint(
                "rebalance", "part"
            )
            partitioned_df.write.options(**NO_SUCCESS_FILE).partitionBy("part").parquet(
                replacement_folder
            )
        else:
            rows.write.options(**NO_SUCCESS_FILE).parquet(f"{replacement_folder}/rows")
        return [
            f"{_REPLACING}/{name}" for name in self._files.names_in(replacement_folder)
        ]

    def _claim_version(self, pending_path: str, manifest: _Manifest) -> bool:
        """Commit by rename and verify the write ID, since Hadoop nests the source in a concurrently created target."""
        self._files.write_text(
            f"{pending_path}/{_MANIFEST}", json.dumps(asdict(manifest))
        )
        renamed = self._files.rename(pending_path, self._folder(manifest.version))
        return (
            renamed and self._manifest(manifest.version).write_id == manifest.write_id
        )
