"""Small-file I/O through the Hadoop FileSystem API, which supports any location Spark can read."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self) -> str:
        """Return the normalized, fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of a file, a directory tree, or all matches of a glob ending in ``*``."""
        matches = (
            self._fs.globStatus(self._path)
            if self._path.getName().endswith("*")
            else None
        )
        paths = (
            [self._path] if matches is None else [match.getPath() for match in matches]
        )
        return sum(self._fs.getContentSummary(path).getLength() for path in paths)

    def matching_size(self) -> int:
        """Return the total size in bytes under the path, expanding globs in any segment as Spark's readers do."""
        matches = self._fs.globStatus(self._path) or []
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def children(self) -> list[str]:
        """Return sorted child names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move(self, path: str) -> bool:
        """Rename the file or directory. Return False if ``path`` exists, e.g. because another job moved it first."""
        target = StoragePath(self._spark, path)
        try:
            moved = not target.exists() and self._fs.rename(self._path, target._path)
        except Py4JJavaError:
            if not target.exists():
                raise
            return False
        if not moved and not target.exists():
            raise OSError(f"could not create {target.qualified()}")
        return moved

    def delete(self) -> None:
        """Delete the path recursively. Use only on paths that the caller created in this run."""
        self._fs.delete(self._path, True)

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = StoragePath(
            self._spark, f"{self.qualified()}/{prefix}-{uuid.uuid4().hex}"
        )
        child.make_folder()
        self._fs.deleteOnExit(child._path)
        return child.qualified()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        return self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> bool:
        """Create the file atomically. Return False if it already exists."""
        temp_file = StoragePath(
            self._spark,
            f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}",
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return temp_file.move(self.qualified())
