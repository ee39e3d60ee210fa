"""Tables readable by external tools: the files in the table root contain exactly the current rows.

Writes use the standard table commit protocol. New files are then moved into the table root, and replaced files are
archived in a hidden subdirectory. During the move, a deliberately invalid marker file makes Parquet readers fail
rather than see an inconsistent state. An interrupted move is completed the next time the table is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtrail.sources.files import StoragePath
from adtrail.sources.tables import DATA_DIR, Batch, Table

_WRITE_PREFIX = "write-"
_MOVE_MARKER = "files-are-being-moved"

# This suffix also hides replaced files from tools that search recursively.
_REPLACED_SUFFIX = ".replaced"


class PlainTable(Table):
    """A table stored as a flat directory of files. Any pre-existing files become its initial data.

    As with any plain directory, a DataFrame created before a rewrite fails if it is evaluated afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, schema, file_format=file_format)
        self._shown_version = 0

    def attach(self, path: str) -> None:
        """Copy existing files into the table so that external tools can find them. Idempotent per source path."""
        source = StoragePath(self.spark, path).qualified()
        df = self.spark.read.format(self._format).load(source)
        self._require_columns(df.schema, source)
        self.append(df.select(*self.schema.names), Batch(source))

    def discard_retired(self) -> list[str]:
        self._show_last_commit()
        return super().discard_retired()

    def _require_writable(self) -> None:
        if self.snapshot().version == 0 and not all(
            StoragePath(self.spark, path).is_file() for path in self.locations()
        ):
            raise ValueError(
                f"{self.path} has subfolders; attach it to a table in another folder"
            )

    def _commit(
        self,
        folder: str,
        batches: Sequence[Batch],
        replaced_folders: Sequence[str] = (),
    ) -> None:
        self._show_last_commit()
        super()._commit(folder, batches, replaced_folders)
        self._show_last_commit()

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        self._show_last_commit()
        return super()._load(folders, schema)

    def _files_of(self, folder: str) -> list[str]:
        if folder.startswith(DATA_DIR):
            return [f"{self.path}/{self._prefix(folder)}*"]
        if folder == self.path and not StoragePath(self.spark, folder).is_file():
            return [f"{self.path}/{name}" for name in self._names_of(folder)]
        return [folder]

    def _prefix(self, folder: str) -> str:
        return f"{_WRITE_PREFIX}{folder.removeprefix(f'{DATA_DIR}/')}-"

    def _names_of(self, folder: str) -> list[str]:
        """List a write's published file names. Passing the table root lists the files that predate the first write."""
        names = StoragePath(self.spark, self.path).children()
        if folder == self.path:
            return [
                name
                for name in names
                if not name.startswith((_WRITE_PREFIX, _MOVE_MARKER))
            ]
        return [name for name in names if name.startswith(self._prefix(folder))]

    def _show_last_commit(self) -> None:
        """Apply the file moves of all commits that have no completion marker yet, oldest first."""
        latest_version = published_version = self.snapshot().version
        while (
            published_version > self._shown_version
            and not self._receipt(published_version).exists()
        ):
            published_version -= 1
        for version in range(published_version + 1, latest_version + 1):
            marker = StoragePath(
                self.spark, f"{self.path}/{_MOVE_MARKER}-{version}.{self._format}"
            )
            owns_marker = marker.publish_text("Try again in a moment.")
            old_folders = set(
                self._read_commit(version - 1)["folders"]
                if version > 1
                else [self.path]
            )
            new_folders = set(self._read_commit(version)["folders"])
            for folder in old_folders - new_folders:
                self._hide(folder)
            for folder in new_folders - old_folders:
                self._show(folder)
            if not marker.move(self._receipt(version).qualified()) and owns_marker:
                marker.delete()
        self._shown_version = latest_version

    def _show(self, folder: str) -> None:
        for name in (
            StoragePath(self.spark, self._locate(folder)).children()
            if folder.startswith(DATA_DIR)
            else []
        ):
            if not name.endswith(_REPLACED_SUFFIX):
                StoragePath(self.spark, f"{self._locate(folder)}/{name}").move(
                    f"{self.path}/{self._prefix(folder)}{name}"
                )

    def _hide(self, folder: str) -> None:
        archive_dir = (
            f"{self.path}/{DATA_DIR}/adopted"
            if folder == self.path
            else self._locate(folder)
        )
        for name in self._names_of(folder):
            StoragePath(self.spark, archive_dir).make_folder()
            StoragePath(self.spark, f"{self.path}/{name}").move(
                f"{archive_dir}/{name}{_REPLACED_SUFFIX}"
            )

    def _receipt(self, version: int) -> StoragePath:
        return StoragePath(
            self.spark, f"{self._commit_file(version).qualified()}.shown"
        )
