"""File utilities for any file system that Spark can access."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession

from tillguard.errors import SetupError


class Location:
    """A path on HDFS, an object store or a mounted disk, opened with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._handle = self._hadoop("Path")(path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._handle)

    def address(self) -> str:
        """Return the fully qualified path, including its scheme and host."""
        return self._system.makeQualified(self._handle).toString()

    def child_names(self) -> list[str]:
        return [
            child.getPath().getName() for child in self._system.listStatus(self._handle)
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def file_sizes(self, pattern: str) -> Iterator[tuple[str, int]]:
        for status in self._matches(pattern):
            if status.isFile():
                yield status.getPath().getName(), status.getLen()

    def move(self, source: str, target: str) -> None:
        """Rename a file within this folder, unless another job has already moved it."""
        source = self._child(source)
        target = self._child(target)
        if not self._system.exists(source):
            return
        if not self._system.exists(target.getParent()):
            self._system.mkdirs(target.getParent())
        if not self._system.rename(source, target) and self._system.exists(source):
            raise SetupError(
                f"Could not move {source.toString()} to {target.toString()}."
            )

    def copy(self, name: str, target: "Location") -> None:
        source = self._child(name)
        hadoop_conf = self._system.getConf()
        copy = self._hadoop("FileUtil").copy
        copy(self._system, source, target._system, target._handle, False, hadoop_conf)

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create the file with the given text. It must not already exist."""
        temp_path = self._handle.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._handle):
            raise SetupError(
                f"Another job wrote {self.path} first; run one writer at a time."
            )

    def _matches(self, pattern: str) -> list:
        return self._system.globStatus(self._child(pattern)) or []

    def _child(self, name: str) -> object:
        return self._hadoop("Path")(f"{self.path}/{name}")

    def _hadoop(self, class_name: str) -> type:
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")


class ManagedFolder(Location):
    """A new, uniquely named folder. The library only ever deletes folders of this type."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._system.mkdirs(self._handle)

    def remove(self) -> None:
        self._system.delete(self._handle, True)


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, prefix)
        self._system.deleteOnExit(self._handle)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._handle)
