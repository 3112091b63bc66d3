"""Path helpers and a JSON commit log for any file system that the cluster can access."""

import json
from functools import cache, cached_property
from os import PathLike
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWrite(RuntimeError):
    """Raised when a write conflicts with a concurrent writer. Nothing was committed."""


class SharedPath:
    """A file or directory, accessed through the same Hadoop file system that Spark uses for it."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return _get_hadoop_class(self.spark, "Path")(self.path)

    @property
    def _fs(self):
        scheme, host, *_ = urlsplit(self.path)
        return _get_file_system(self.spark, f"{scheme}://{host}/" if scheme else "/")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which does not depend on a client's default file system."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths relative to this directory, fetched from the JVM as a single string."""
        statuses = self._fs.globStatus((self / pattern)._hadoop_path)
        if not statuses:
            return []
        paths = _get_hadoop_class(self.spark, "FileUtil").stat2Paths(statuses)
        listing = (
            _get_jvm_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\n")
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        folder = self.path.rpartition("/")[0]
        temp_file = SharedPath(self.spark, f"{folder}/_draft-{uuid4().hex}")
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path to `target`, which must not already exist."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise ConcurrentWrite(f"could not publish {target.path}")

    def new_folder(self, prefix: str) -> "OwnFolder":
        return OwnFolder(self, prefix)


class OwnFolder(SharedPath):
    """A directory with a unique random name. These are the only paths that the library ever deletes."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.name = prefix + uuid4().hex
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)


class CommitLog:
    """A log of immutable JSON records, committed atomically and numbered consecutively from 1."""

    def __init__(self, folder: SharedPath):
        self.folder = folder
        self._seen = 0
        self._last_read: tuple[int, dict] = (0, {})

    def last_number(self) -> int:
        """Return the latest record number, or 0 if empty. Exponential search keeps this fast on long logs."""
        number, step = self._seen, 1
        while step:
            if self._file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        self._seen = number
        return number

    def read(self, number: int) -> dict:
        cached_number, record = self._last_read
        if cached_number != number:
            record = json.loads(self._file(number).read_text())
            self._last_read = number, record
        return record

    def last(self) -> dict | None:
        number = self.last_number()
        return self.read(number) if number else None

    def append(self, record: dict) -> None:
        self.write(self.last_number() + 1, record)

    def write(self, number: int, record: dict) -> None:
        """Commit a record. Raises `ConcurrentWrite` if another writer has already committed `number`."""
        self._file(number).publish(f"{json.dumps(record)}\n".encode())

    def _file(self, number: int) -> SharedPath:
        return self.folder / f"{number:010d}.json"


@cache
def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_hadoop_class(spark: SparkSession, name: str):
    return _get_jvm_class(spark, f"org.apache.hadoop.fs.{name}")


@cache
def _get_file_system(spark: SparkSession, root: str):
    return _get_hadoop_class(spark, "Path")(root).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )
