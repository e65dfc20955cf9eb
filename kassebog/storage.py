"""File system access through Hadoop on the driver and PyArrow on executors."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Buffer, Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession


class Location:
    """A path on any file system that the Spark session can read."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, with mount points resolved so that it is valid on every node."""
        resolved = self._fs.resolvePath(self._path) if self.exists() else self._path
        return resolved.toUri().toASCIIString().rstrip("/")

    @property
    def text(self) -> str:
        """The fully qualified path in the format used by Spark's file sources."""
        return self._path.toString().rstrip("/")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or [] if it is missing."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid one Py4J call per path.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        joined = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(posixpath.basename(path) for path in joined.split("\0") if path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read(self) -> bytes:
        """Read a small file into driver memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> bool:
        """Create a small file atomically. Return False if the path already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.unfinished")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self.exists() and self._fs.rename(temp_path, self._path)


class TaskFileSystem:
    """Executor-side file access, using paths relative to a ``Location.uri``."""

    def __init__(self, uri: str):
        self._fs, self._root = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
        self._made = {self._root}

    def list(self, path: str, deep: bool) -> Iterator[tuple[str, FileInfo]]:
        """Yield (relative path, info) for each file and subdirectory, recursively if ``deep``."""
        selector = FileSelector(self._full(path), allow_not_found=True, recursive=deep)
        for info in self._fs.get_file_info(selector):
            if info.type in (FileType.File, FileType.Directory):
                try:
                    full_path = info.path
                except UnicodeDecodeError as error:
                    full_path = error.object.decode(errors="replace")
                yield full_path.removeprefix(f"{self._root}/"), info

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if there is no such file."""
        info = self._fs.get_file_info(self._full(path))
        return info.size if info.is_file else None

    def open(self, path: str) -> NativeFile:
        """Open a file for random-access reading."""
        return self._fs.open_input_file(self._full(path))

    def read(self, path: str) -> bytes:
        with self.open(path) as stream:
            return stream.read()

    @contextmanager
    def create(self, path: str) -> Iterator[NativeFile]:
        """Open a hidden temporary file for writing and rename it to ``path`` on success."""
        temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
        with self._fs.open_output_stream(self._prepared(temp_path)) as stream:
            yield stream
        self.move(temp_path, self, path)

    def write(self, path: str, content: Buffer) -> None:
        with self.create(path) as stream:
            stream.write(content)

    def move(self, path: str, target: TaskFileSystem, new_path: str) -> None:
        """Move a file to a directory on the same file system."""
        self._fs.move(self._full(path), target._prepared(new_path))

    def _full(self, path: str) -> str:
        return f"{self._root}/{path}" if path else self._root

    def _prepared(self, path: str) -> str:
        """Return the full path, creating its parent directory if needed."""
        parent = posixpath.dirname(self._full(path))
        if parent not in self._made:
            self._fs.create_dir(parent)
            self._made.add(parent)
        return self._full(path)
