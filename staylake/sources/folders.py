"""Helpers for folders and small text files on any file system Spark is configured for."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.url: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def _path(self, name: str):
        return self._new_path(f"{self.url}/{name}")

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(name))
        )
        return sorted(child for child in names if not child.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically, by writing a temporary file and renaming it."""
        temp_path = self._path(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._path(name)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.url}/{name}")

    def new_subfolder(self, prefix: str) -> TempFolder:
        """Return a uniquely named subfolder without creating it."""
        return TempFolder(self, f"{prefix}{uuid4().hex}")


class TempFolder:
    """A randomly named folder owned by this run. The library never deletes any other kind of folder."""

    def __init__(self, parent: HadoopFolder, name: str):
        self._parent = parent
        self.name = name
        self.url = f"{parent.url}/{name}"

    def remove(self, child: str = "") -> None:
        self._parent._fs.delete(self._parent._path(f"{self.name}/{child}"), True)

    def remove_on_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._parent.make(self.name)
        self._parent._fs.deleteOnExit(self._parent._path(self.name))
