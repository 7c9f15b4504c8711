"""Basic file operations for any Hadoop-compatible file system."""

import uuid
from contextlib import closing
from datetime import datetime

from pyspark.sql import SparkSession

from tapetalk.functions.time import MILLIS, from_micros


class Folder:
    """A directory on a file system accessible to Spark. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self, name: str) -> str:
        """Return the fully qualified URI, for readers that resolve relative paths differently."""
        return self._files.makeQualified(self._locate(name)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._locate(name))

    def require(self) -> None:
        """Raise if the path does not exist, so that a typo is not mistaken for an empty dataset."""
        if not self.exists():
            raise FileNotFoundError(self.path)

    def names(self, name: str = "") -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def modified(self, name: str) -> datetime:
        """Return the modification time of a file or directory."""
        return from_micros(
            MILLIS * self._files.getFileStatus(self._locate(name)).getModificationTime()
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on directories that the caller created."""
        self._files.delete(self._locate(name), True)

    def publish(self, staging_dir: str, name: str) -> bool:
        """Commit a staging directory with a single rename; return False if the target already exists."""
        return not self.exists(name) and self._files.rename(
            self._locate(staging_dir), self._locate(name)
        )

    def first_text(self, name: str, text: str) -> str:
        """Read the file ``name`` (``directory/file``), creating it with ``text`` if its directory is missing.

        With concurrent jobs, the first writer wins and all read its text. The whole directory is renamed
        because on some file systems renaming a single file would overwrite the existing one.
        """
        parent_dir, _, filename = name.rpartition("/")
        if not self.exists(parent_dir):
            staging_dir = f"{parent_dir}.{uuid.uuid4().hex}.staged"
            with closing(
                self._files.create(self._locate(f"{staging_dir}/{filename}"), False)
            ) as stream:
                stream.write(text.encode())
            self.publish(staging_dir, parent_dir)
        return self.read_text(name)

    def _locate(self, name: str):
        return self._hadoop_path(self / name)
