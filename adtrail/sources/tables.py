"""Parquet sinks with atomic, idempotent writes.

Spark's ``foreachBatch`` may deliver a batch twice, and a plain directory exposes partial writes. Each write therefore
goes to its own directory, and a small versioned commit file then records the table's data directories and committed
batches. Readers use the latest commit. Failed writes are never committed, and nothing is ever overwritten.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtrail.sources.files import StoragePath

DATA_DIR = "_data"
_COMMITS_DIR = "_commits"

# Writes below this size are candidates for compaction.
SMALL_WRITE_BYTES = 256 * 2**20

# Directories written and committed by this process, which are the only ones it ever deletes.
_own_folders: set[str] = set()


class SchemaMismatchError(ValueError):
    """The input data or the target doesn't match the table schema."""


class ConcurrentRewriteError(RuntimeError):
    """Another job replaced the data from which a rewrite was computed."""


class Batch(NamedTuple):
    """The idempotency key of a write. Batch numbers increase monotonically per writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Snapshot:
    """Table state as of a commit: its data directories and each writer's latest batch number."""

    version: int = 0
    folders: tuple[str, ...] = ()
    batches: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: Batch) -> bool:
        return (
            batch.writer in self.batches and batch.number <= self.batches[batch.writer]
        )


class Table:
    """A table at ``path``, created on first write. A path with existing files but no commit log is read-only."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = StoragePath(spark, path).qualified()
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._format = file_format
        self._latest = Snapshot()
        self._sizes: dict[str, int] = {}
        if self.snapshot().version == 0 and StoragePath(spark, path).children():
            self._require_columns(
                spark.read.format(file_format).load(path).schema, path
            )
            self._latest = Snapshot(folders=(self.path,))

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Versions are contiguous, so an exponential search avoids listing all commits."""
        version, step = self._latest.version, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._latest.version:
            commit = self._read_commit(version)
            self._require_columns(StructType.fromJson(commit["schema"]), self.path)
            self._latest = Snapshot(
                version, tuple(commit["folders"]), commit["batches"]
            )
        return self._latest

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a snapshot, by default the latest. Later writes don't change the result."""
        return self._load((snapshot or self.snapshot()).folders, self.schema)

    def locations(self, snapshot: Snapshot | None = None) -> list[str]:
        """Return a snapshot's data paths, for use by external readers."""
        return [
            path
            for folder in (snapshot or self.snapshot()).folders
            for path in self._files_of(folder)
        ]

    def small_writes(self, threshold_bytes: int = SMALL_WRITE_BYTES) -> Snapshot:
        """Return the latest snapshot restricted to writes smaller than ``threshold_bytes``."""
        folders = self.snapshot().folders
        for folder in set(folders) - self._sizes.keys():
            self._sizes[folder] = sum(
                StoragePath(self.spark, path).size() for path in self._files_of(folder)
            )
        self._sizes = {folder: self._sizes[folder] for folder in folders}
        return Snapshot(
            folders=tuple(
                folder for folder in folders if self._sizes[folder] < threshold_bytes
            )
        )

    def append(self, df: DataFrame, *batches: Batch) -> None:
        """Append rows, unless the given batches have already been committed."""
        if not self.holds(*batches):
            self._commit(self._write(df), batches)

    def attach(self, path: str) -> None:
        """Register existing files without copying or ever modifying them. Attaching the same path again is a no-op."""
        source = StoragePath(self.spark, path).qualified()
        if not self.holds(Batch(source)):
            self._require_columns(
                self.spark.read.format(self._format).load(source).schema, source
            )
            self._commit(source, [Batch(source)])

    def replace(self, df: DataFrame, base: Snapshot | None = None) -> DataFrame:
        """Replace the ``base`` snapshot, by default the latest, with ``df`` and read the written rows back.

        Rows appended since ``base`` are preserved, so a table can be rewritten while a stream writes to it.
        """
        replaced_folders = (base or self.snapshot()).folders
        folder = self._write(df)
        self._commit(folder, [], replaced_folders)
        return self._load([folder], df.schema)

    def holds(self, *batches: Batch) -> bool:
        """Return True if at least one batch is given and all of them have been committed."""
        snapshot = self.snapshot()
        return bool(batches) and all(snapshot.holds(batch) for batch in batches)

    def discard_retired(self) -> list[str]:
        """Delete the data directories that this run wrote and that have since been replaced.

        Return the remaining orphaned directories, which earlier runs replaced or left uncommitted.
        Deleting those is up to the table's owner.
        """
        all_folders = [
            f"{self.path}/{DATA_DIR}/{name}"
            for name in StoragePath(self.spark, f"{self.path}/{DATA_DIR}").children()
        ]
        owned_folders = _own_folders.intersection(all_folders)
        live_folders = set(map(self._locate, self.snapshot().folders))
        for folder in owned_folders - live_folders:
            StoragePath(self.spark, folder).delete()
            _own_folders.discard(folder)
        return [
            folder
            for folder in all_folders
            if folder not in live_folders and folder not in owned_folders
        ]

    def _write(self, df: DataFrame) -> str:
        self._require_columns(
            StructType([f for f in df.schema if f.name in self.schema.names]),
            "the new rows",
        )
        self._require_writable()
        folder = f"{DATA_DIR}/{uuid.uuid4().hex}"
        df.write.save(
            self._locate(folder),
            format=self._format,
            partitionBy=self._partition_by or None,
        )
        return folder

    def _commit(
        self,
        folder: str,
        batches: Sequence[Batch],
        replaced_folders: Sequence[str] = (),
    ) -> None:
        while not self.holds(*batches):
            snapshot = self.snapshot()
            if not set(replaced_folders) <= set(snapshot.folders):
                raise ConcurrentRewriteError(self.path)
            commit = {
                "schema": self.schema.jsonValue(),
                "folders": [
                    existing
                    for existing in snapshot.folders
                    if existing not in replaced_folders
                ]
                + [folder],
                "batches": {**snapshot.batches, **dict(batches)},
            }
            if self._commit_file(snapshot.version + 1).publish_text(json.dumps(commit)):
                if folder.startswith(DATA_DIR):
                    _own_folders.add(self._locate(folder))
                return

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return (
                self.spark.range(1)
                .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        return (
            self._reader()
            .schema(schema)
            .load(self.locations(Snapshot(folders=tuple(folders))))
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self._format).option(
            "ignoreInvalidPartitionPaths", True
        )

    def _files_of(self, folder: str) -> list[str]:
        return [self._locate(folder)]

    def _locate(self, folder: str) -> str:
        return f"{self.path}/{folder}" if folder.startswith(DATA_DIR) else folder

    def _commit_file(self, version: int) -> StoragePath:
        return StoragePath(
            self.spark, f"{self.path}/{_COMMITS_DIR}/{version:012d}.json"
        )

    def _read_commit(self, version: int) -> dict:
        return json.loads(self._commit_file(version).read_text())

    def _require_writable(self) -> None:
        if self.path in self.snapshot().folders:
            raise ValueError(
                f"readers of the plain files in {self.path} would miss new rows; attach them to a table"
            )

    def _require_columns(self, actual: StructType, source: str) -> None:
        def get_column_types(schema: StructType) -> dict[str, str]:
            return {f.name: f.dataType.simpleString() for f in schema}

        if get_column_types(actual) != get_column_types(self.schema):
            raise SchemaMismatchError(
                f"expected {self.schema.simpleString()} but found {actual.simpleString()} in {source}"
            )
