"""File utilities for any Hadoop-compatible file system."""

import copy
import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @cached_property
    def _hadoop_path(self):
        return self._path_class(self.path)

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}".rstrip("/")
        vars(child).pop("_hadoop_path", None)
        return child

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def has_files(self) -> bool:
        """Return whether the path or glob matches a file, or a directory tree containing a file Spark would read."""

        def contains_file(statuses, skip_hidden: bool) -> bool:
            for status in (statuses[index] for index in range(len(statuses or ()))):
                if not (skip_hidden and _is_hidden(status.getPath().getName())):
                    if status.isFile() or contains_file(
                        self._file_system.listStatus(status.getPath()), True
                    ):
                        return True
            return False

        return contains_file(
            self._file_system.globStatus(self._hadoop_path), "*" in self.path
        )

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding hidden ones that Spark skips. A file lists itself."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not _is_hidden(name))

    def folders(self, depth: int) -> list[str]:
        """Return the relative paths of entries ``depth`` levels down. Depth 0 returns only the empty path."""
        paths = [[]]
        for _ in range(depth):
            paths = [
                [*path, name]
                for path in paths
                for name in (self / "/".join(path)).names()
            ]
        return ["/".join(path) for path in paths]

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory by writing a temporary file and renaming it."""
        temp_file = self / f".{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, raising ``FileExistsError`` if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        parent = target._hadoop_path.getParent()
        if not self._file_system.exists(parent):
            self._file_system.mkdirs(parent)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def merge_into(self, target: "Location", depth: int, prefix: str) -> None:
        """Move the files nested ``depth`` directories deep into ``target``.

        Subdirectories missing from ``target`` are moved whole. Other files get ``prefix`` prepended to their names.
        """
        for name in self.names():
            destination = target / (name if depth else prefix + name)
            if depth and destination.exists():
                (self / name).merge_into(destination, depth - 1, prefix)
            else:
                (self / name).move_to(destination)
