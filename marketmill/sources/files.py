"""Manage folders and small JSON records on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from marketmill.errors import StoreError

# Hadoop paths created by this process, keyed by fully qualified path. Only these are ever deleted.
_CREATED_FOLDERS: dict[str, object] = {}
_IN_PROGRESS_PATHS: set[str] = set()


class Folder:
    """A folder on local disk, HDFS or an object store. Existing entries are never overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def _full_name(self, name: str) -> str:
        return self._fs.makeQualified(self._at(name)).toString()

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_file(self, name: str = "") -> bool:
        return self.exists(name) and self._fs.getFileStatus(self._at(name)).isFile()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of a subfolder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith((".", "_")))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def modified_at(self, name: str = "") -> int:
        """Return the modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def set_modified_at(self, name: str, timestamp_ms: int) -> None:
        """Set the modification time in epoch milliseconds. Object stores set it themselves on rename."""
        self._fs.setTimes(self._at(name), timestamp_ms, -1)

    def read_record(self, name: str) -> dict | None:
        """Read a JSON record, or return None if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_record(self, name: str, record: dict) -> None:
        """Write a JSON record atomically. Raise `StoreError` if `name` already exists."""
        parent, separator, _ = name.rpartition("/")
        temp_name = f"{parent}{separator}_draft-{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        self.put_in_place(temp_name, name)
        self.note_as_own(name)

    def put_in_place(self, temp_name: str, name: str) -> None:
        """Rename a fully written file to its final name. Raise `StoreError` if `name` already exists."""
        if self.exists(name) or not self._fs.rename(
            self._at(temp_name), self._at(name)
        ):
            raise StoreError(
                f"Cannot create {self / name}: another writer got there first"
            )

    def note_as_own(self, name: str) -> None:
        """Register a newly created entry as owned by this process, so that `remove_own` can delete it."""
        _CREATED_FOLDERS[self._full_name(name)] = self._at(name)

    def remove_own(self, name: str) -> bool:
        """Delete an entry only if this process owns it, and return whether it was owned."""
        owned_path = _CREATED_FOLDERS.pop(self._full_name(name), None)
        if owned_path is not None:
            self._fs.delete(owned_path, True)
        return owned_path is not None

    def is_under_way(self, name: str) -> bool:
        """Return whether an `attempt` in this process is still writing to the folder."""
        return self._full_name(name) in _IN_PROGRESS_PATHS

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = self._create_unique(f"{prefix}-")
        self._fs.deleteOnExit(self._at(name))
        return self / name

    @contextmanager
    def attempt(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder under `parent`, and delete it if the block raises."""
        name = self._create_unique(f"{parent}/")
        _IN_PROGRESS_PATHS.add(qualified_path := self._full_name(name))
        try:
            yield name
        except Exception:
            self.remove_own(name)
            raise
        finally:
            _IN_PROGRESS_PATHS.discard(qualified_path)

    def _create_unique(self, prefix: str) -> str:
        name = prefix + uuid4().hex
        self._fs.mkdirs(self._at(name))
        self.note_as_own(name)
        return name


def is_generated_name(name: str) -> bool:
    """Return whether a path ends in a hex UUID, like the folders created by this module."""
    return bool(re.search(r"[0-9a-f]{32}\Z", name))
