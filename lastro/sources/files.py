"""Folder operations on any file system that Spark can write to."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession


def arrow_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to a PyArrow file system and path. Also works on executors."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def is_arrow_accessible(uri: str) -> bool:
    """Return whether PyArrow can find ``uri``. Some stores are only accessible through Spark."""
    try:
        file_system, path = arrow_file_system(uri)
        return file_system.get_file_info(path).type != fs.FileType.NotFound
    except (ArrowException, OSError):
        return False


def escape_glob(name: str) -> str:
    """Escape Hadoop glob metacharacters so ``name`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name)


class Folder:
    """A Hadoop FileSystem wrapper whose methods take paths relative to a root folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._temporary: set[str] = set()
        self.root: str = self._fs.makeQualified(root).toString()

    def path(self, rel_path: str) -> str:
        return f"{self.root}/{rel_path}"

    def exists(self, rel_path: str = "") -> bool:
        return self._fs.exists(self._at(rel_path))

    def is_file(self, rel_path: str) -> bool:
        return self._fs.getFileStatus(self._at(rel_path)).isFile()

    def names(self, rel_path: str = "") -> list[str]:
        """List the non-hidden names in a subfolder, or return an empty list if it is missing."""
        if not self.exists(rel_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(rel_path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, rel_path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(rel_path)).getLength()

    def times(self, pattern: str) -> dict[str, float]:
        """Map each path matching a glob to its modification time in epoch seconds."""
        matches = (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.root)}/{pattern}")
            )
            or []
        )
        return {
            status.getPath().toString(): status.getModificationTime() / 1000
            for status in matches
        }

    def touch(self, rel_path: str) -> None:
        """Write an empty file, overwriting any existing one, so the file system sets its mtime."""
        self._fs.create(self._at(rel_path), True).close()

    def make(self, rel_path: str) -> None:
        self._fs.mkdirs(self._at(rel_path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        destination = self._at(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._at(source), destination
        ):
            raise OSError(f"Could not move {self.path(source)} to {self.path(target)}")

    def read_text(self, rel_path: str) -> str:
        stream = self._fs.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str) -> None:
        """Create a small text file atomically."""
        stream = self._fs.create(self._at(f"{rel_path}.partial"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{rel_path}.partial", rel_path)

    def make_temporary(self, rel_path: str) -> str:
        """Create a subfolder that is deleted on application exit, and return its path."""
        if self.exists(rel_path):
            raise FileExistsError(self.path(rel_path))
        self.make(rel_path)
        self._fs.deleteOnExit(self._at(rel_path))
        self._temporary.add(rel_path)
        return self.path(rel_path)

    def keep(self, rel_path: str) -> None:
        """Cancel delete-on-exit for a folder created by ``make_temporary``."""
        self._fs.cancelDeleteOnExit(self._at(rel_path))

    def remove_temporary(self) -> None:
        """Delete only the folders that this instance created with ``make_temporary``."""
        while self._temporary:
            self._fs.delete(self._at(self._temporary.pop()), True)

    def _at(self, rel_path: str):
        return self._hadoop_path(self.path(rel_path))
