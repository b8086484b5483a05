"""Folder utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on the local file system, HDFS or an object store, depending on its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
        return (self / "_SUCCESS").exists()

    def contains(self, path: str) -> bool:
        """Return whether ``path`` is this folder or is nested under it."""
        return Folder(self._spark, path)._address().startswith(self._address())

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def touch(self) -> None:
        """Create an empty marker file at this path."""
        self._files.createNewFile(self._location)

    def _address(self) -> str:
        return f"{self._files.makeQualified(self._location).toString()}/"


class ScratchFolder(Folder):
    """A uniquely named folder, ``<label>.<random>``. Only scratch folders support removal."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent._spark, f"{parent.path}/{label}.{uuid.uuid4().hex}")

    @staticmethod
    def label_of(name: str) -> str:
        """Extract the label from a scratch folder name."""
        return name.rpartition(".")[0]

    @contextmanager
    def until_complete(self) -> Iterator["ScratchFolder"]:
        """Yield the folder, then mark it complete on success or remove it on failure."""
        try:
            yield self
        except BaseException:
            self.remove()
            raise
        (self / "_SUCCESS").touch()

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._files.delete(self._location, True)
