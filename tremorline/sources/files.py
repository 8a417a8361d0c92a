"""Directory operations and small metadata files on any file system Spark is configured for."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

_DRAFT = ".draft"


@dataclass(frozen=True)
class Entry:
    name: str
    is_folder: bool
    modified_millis: int


@dataclass(frozen=True)
class Location:
    """A file or folder on HDFS, an object store or a local disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def _hadoop(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def entries(self) -> list[Entry]:
        """List this folder's entries. A subfolder uses its first child's modification time."""
        file_system, path = self._hadoop()
        entries = []
        for status in file_system.listStatus(path) if file_system.exists(path) else ():
            children = file_system.listStatusIterator(status.getPath())
            modified = (
                children.next() if children.hasNext() else status
            ).getModificationTime()
            entries.append(
                Entry(status.getPath().getName(), status.isDirectory(), modified)
            )
        return entries

    def files_and_bytes(self) -> tuple[int, int]:
        """Return this folder's recursive file count and total size in bytes."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            return 0, 0
        summary = file_system.getContentSummary(path)
        return summary.getFileCount(), summary.getLength()

    def new_work_folder(self, prefix: str) -> WorkFolder:
        """Create a uniquely named subfolder."""
        folder = WorkFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)
        file_system, path = folder._hadoop()
        file_system.mkdirs(path)
        return folder

    def read_json(self) -> Any:
        """Return the parsed JSON, or None if the file is missing or malformed."""
        file_system, path = self._without_checksums()
        # Renames are not atomic on object stores, so a crash may leave only the temp file.
        if not (
            file_system.exists(path) or file_system.exists(path := path.suffix(_DRAFT))
        ):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def write_json(self, value: dict | None) -> None:
        """Write to a temp file and rename it, so a crash leaves either the old or new value."""
        file_system, path = self._without_checksums()
        content = json.dumps(value, default=str).encode()
        temp_path = path.suffix(_DRAFT)
        stream = file_system.create(temp_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not file_system.rename(temp_path, path):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileUtil.rename(file_system, temp_path, path, options)

    def _without_checksums(self) -> tuple[Any, Any]:
        """Bypass local checksum files, which cannot be renamed atomically with the data file."""
        file_system, path = self._hadoop()
        is_local = file_system.getUri().getScheme() == "file"
        return file_system.getRawFileSystem() if is_local else file_system, path


class WorkFolder(Location):
    """A temporary folder owned by this application. Only these folders can be deleted."""

    def remove(self) -> None:
        file_system, path = self._hadoop()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    def remove_on_exit(self) -> None:
        file_system, path = self._hadoop()
        file_system.deleteOnExit(path)
