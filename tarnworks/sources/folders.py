"""Read and write small control files on any Hadoop file system."""

import json
import logging
import os

from pyspark.sql import SparkSession

from tarnworks.session import make_unique_name

log = logging.getLogger(__name__)


class Folder:
    """A folder of immutable, write-once JSON records."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._jvm_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, for tasks that don't know the default file system."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._root)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def total_bytes(self) -> int:
        """Return the total size in bytes of the folder, including subfolders."""
        return self._files.getContentSummary(self._root).getLength()

    def modified_at(self) -> int:
        """Return the folder's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._root).getModificationTime()

    def read(self, name: str) -> dict:
        """Read a JSON record written by `publish`."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, record: dict) -> bool:
        """Atomically write ``record`` to ``name``. Return False if ``name`` already exists.

        Only one concurrent writer succeeds, provided that a rename fails when its target exists.
        Stores that rename by copying, such as S3, require a single writer per folder at a time.
        """
        temp_name = f"_draft-{make_unique_name()}"
        self.write_bytes(temp_name, json.dumps(record).encode())
        temp_path = self._child(temp_name)
        target_path = self._child(name)
        published = self._take_name(temp_path, target_path)
        self._files.delete(temp_path, False)
        if not published and not self._files.exists(target_path):
            raise OSError(f"cannot create {self.path}/{name}")
        return published

    def settle(self, name: str, record: dict) -> dict:
        """Return the existing record at ``name``, or publish and return ``record`` if absent."""
        if self.has(name) or not self.publish(name, record):
            return self.read(name)
        return record

    def _take_name(self, temp_path, target_path) -> bool:
        if self._files.getUri().getScheme() == "file":
            # A local rename would overwrite an existing target; a hard link fails instead.
            try:
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
                return True
            except FileExistsError:
                return False
            except OSError:
                log.debug("%s has no hard links", self.path)
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def _child(self, name: str):
        return self._jvm_path(f"{self.path}/{name}")
