"""Path utilities for any Hadoop file system available to the Spark session."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

_MAX_CONCURRENT_MOVES = 16


def unique_name() -> str:
    """Return a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:12]}"


class Location:
    """A file or directory path with the metadata operations that the tables need.

    Deletion is deliberately unsupported. Only a ``ScratchSpace`` can delete, and only inside the
    directory it created.
    """

    def __init__(self, spark: SparkSession, path: str | Location):
        self._path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_hadoop = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child._path = f"{self._path}/{name}"
        return child

    @property
    def _hadoop_path(self):
        return self._to_hadoop(self._path)

    @property
    def uri(self) -> str:
        """The fully qualified path, including scheme and host, with any ``..`` resolved."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the direct children that match a glob pattern."""
        statuses = self._fs.globStatus((self / pattern)._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses or ())

    def all_files(self) -> Iterator[str]:
        """Recursively yield all file paths, including those in directories Spark's readers skip."""
        files = self._fs.listFiles(self._hadoop_path, True)
        while files.hasNext():
            yield files.next().getPath().toString()

    def make(self) -> Location:
        """Create this directory and its parents if they do not exist."""
        if not self._fs.mkdirs(self._hadoop_path):
            raise OSError(f"could not create {self}")
        return self

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        target_path = target._hadoop_path
        if self._fs.exists(target_path):
            raise FileExistsError(str(target))
        if not self._fs.rename(self._hadoop_path, target_path):
            raise OSError(f"could not move {self} to {target}")

    def read_json(self) -> Any:
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. An existing file is never overwritten."""
        with closing(self._fs.create(self._hadoop_path, False)) as stream:
            stream.write(content)


def move_all(moves: Iterable[tuple[Location, Location]]) -> None:
    """Rename sources to their targets concurrently, since each rename blocks on a remote call."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(pool.map(lambda move: Location.move_to(*move), moves))
