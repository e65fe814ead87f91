"""Directory and small-file operations on any storage accessible to the Spark session."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to its root."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = path
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_type(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path_type(self._root))

    def qualified(self) -> str:
        """Return the fully qualified path, in the format Spark uses to report file paths."""
        return self._system.makeQualified(self._path_type(self._root)).toString()

    def uri(self) -> str:
        return (
            self._system.makeQualified(self._path_type(self._root)).toUri().toString()
        )

    def resolved_uri(self) -> str:
        """Return the directory's URI after resolving mount points and symlinks."""
        return (
            self._system.resolvePath(self._path_type(self._root))
            .toUri()
            .toASCIIString()
        )

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        return [
            _get_relative_path(status, pattern) for status in self._matches(pattern)
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def tree(self) -> Iterator[tuple[str, bool]]:
        """Recursively yield `(relative_path, is_file)` pairs, starting with the root as "."."""
        pending_dirs = ["."] if self.exists() else []
        while pending_dirs:
            directory = pending_dirs.pop()
            yield directory, False
            for status in self._system.listStatus(self._locate(directory)):
                name = posixpath.normpath(f"{directory}/{status.getPath().getName()}")
                if status.isDirectory():
                    pending_dirs.append(name)
                else:
                    yield name, True

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if the target already exists."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        target = self._locate(name)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was written by another job")

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Fails if the target already exists."""
        source = self._locate(name)
        target = self._locate(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"Cannot move {source.toString()} to {target.toString()}")

    def remove(self, name: str) -> None:
        """Delete a file or directory. Use only on paths that the caller created in this run."""
        self._system.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._path_type(posixpath.join(self._root, name))

    def _matches(self, pattern: str):
        glob_path = self._path_type(posixpath.join(literal_path(self._root), pattern))
        return self._system.globStatus(glob_path) or []


def _get_relative_path(status, pattern: str) -> str:
    depth = pattern.count("/") + 1
    return "/".join(status.getPath().toString().split("/")[-depth:])
