"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path_type(path)
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_temporary = False

    def create(self) -> None:
        """Create the directory. Raises if it already exists."""
        if self._system.exists(self._folder) or not self._system.mkdirs(self._folder):
            raise FileExistsError(f"cannot make a new folder at {self.path}")

    def create_temporary(self) -> None:
        """Create the directory, which must not exist, and mark it for deletion on exit."""
        self.create()
        self._system.deleteOnExit(self._folder)
        self._is_temporary = True

    def remove_temporary(self) -> None:
        """Delete the directory. This instance must have created it via :meth:`create_temporary`."""
        if not self._is_temporary:
            raise PermissionError(f"{self.path} is not a temporary folder of this run")
        self._system.delete(self._folder, True)

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self._system.exists(self._folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._folder)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._system.exists(self._path_type(self._folder, name))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._system.open(self._path_type(self._folder, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. Raises if it already exists."""
        temp_path = self._path_type(self._folder, f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(
            temp_path, self._path_type(self._folder, name)
        ):
            raise FileExistsError(f"another job has written {self.path}/{name}")


class CommitLog:
    """An append-only log of JSON entries, numbered from 1 and written atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = HadoopDirectory(spark, path)

    def last_no(self) -> int:
        """Return the latest entry number, or 0. Uses binary search to avoid listing a long log."""
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.has(self._name(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, entry_no: int) -> Any:
        """Read and parse a log entry."""
        return self._folder.read_json(self._name(entry_no))

    def write(self, entry_no: int, content: Any) -> None:
        """Append the next entry. Raises if another job has already written ``entry_no``."""
        self._folder.create_json(self._name(entry_no), content)

    @staticmethod
    def _name(entry_no: int) -> str:
        return f"{entry_no:08d}.json"
