"""Small-file I/O and directory listings through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._config = spark._jsc.hadoopConfiguration()
        self._files = self._path.getFileSystem(self._config)

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> Folder:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        entry_names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called ``name``."""
        return self._files.exists(self._entry(name))

    def file_count(self, name: str) -> int:
        """Count the files under an entry recursively."""
        return self._files.getContentSummary(self._entry(name)).getFileCount()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically, failing if it already exists."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def copy_in(self, path: str, name: str) -> None:
        """Copy a file from any file system into the folder, failing if ``name`` already exists."""
        source_path = self._new_path(path)
        copy = self._jvm.org.apache.hadoop.fs.FileUtil.copy
        source_fs = source_path.getFileSystem(self._config)
        copy(
            source_fs,
            source_path,
            self._files,
            self._entry(name),
            False,
            False,
            self._config,
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if ``new_name`` already exists."""
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"{self.uri}/{new_name}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        subfolder = self._entry(f"temporary-{uuid.uuid4().hex}")
        self._files.mkdirs(subfolder)
        try:
            yield subfolder.toString()
        finally:
            self._files.delete(subfolder, True)

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        subfolder = self._entry(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(subfolder)
        self._files.deleteOnExit(subfolder)
        return subfolder.toString()

    def _entry(self, name: str):
        return self._new_path(self._path, name)
