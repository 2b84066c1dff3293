"""Helpers for folders on Hadoop-compatible file systems and the cluster's shared work folder."""

from __future__ import annotations

import json
import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

logger = logging.getLogger("logcellar")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

STRICT_READ = {"ignoreCorruptFiles": False, "ignoreMissingFiles": False}
"""Reader options for persisted state: silently skipping a file would change a resume position."""


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the work folder shared by all cluster nodes."""
    return f"{_get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(
    spark: SparkSession, target: str | None, output_name: str
) -> str:
    """Log and return a job's output path, defaulting to a new path in the shared folder."""
    path = target or new_work_path(spark, output_name)
    logger.info("writing %s to %s", output_name, path)
    return path


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logcellar-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


class StoredFile(NamedTuple):
    """A file's path relative to its folder, and its size in bytes."""

    name: str
    size: int


class Folder:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(self.path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(root)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme, as it appears in Spark's listings."""
        return self._root.toString()

    @property
    def encoded_uri(self) -> str:
        return self._root.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the folder exists. Raises if the path is a file or the check fails."""
        if self.is_file():
            raise NotADirectoryError(self.path)
        return self._fs.exists(self._root)

    def is_file(self) -> bool:
        return self._fs.isFile(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._root).getLength()

    def glob(self, pattern: str) -> list[StoredFile]:
        """List the entries whose relative path matches a glob pattern."""
        root = self.uri
        statuses = (
            self._fs.globStatus(self._hadoop_path(f"{escape_glob(root)}/{pattern}"))
            or []
        )
        return [
            StoredFile(status.getPath().toString()[len(root) + 1 :], status.getLen())
            for status in statuses
        ]

    def make(self, name: str = "") -> None:
        """Create a subfolder, or the folder itself, including any missing parents."""
        if not self._fs.mkdirs(self._at(name)):
            raise OSError(f"cannot create {self.path}/{name}")

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def set_time(self, name: str, epoch_seconds: float) -> None:
        """Set a file's modification time, if the file system supports it."""
        self._fs.setTimes(self._at(name), round(epoch_seconds * 1000), -1)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small new file."""
        stream = self._fs.create(self._at(f"{name}.partial"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(f"{name}.partial", name)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A folder with a unique random name. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")
        self.name = self.path.rpartition("/")[2]

    def remove(self, name: str = "") -> None:
        """Recursively delete a path within the folder, or the whole folder by default."""
        self._fs.delete(self._at(name), True)


class JsonStateStore:
    """Versioned store for a small JSON value alongside a job's data. The last write wins."""

    _FILE = "value.json"

    def __init__(self, parent: Folder, name: str) -> None:
        self._folder = Folder(parent.spark, f"{parent.path}/{name}")
        self._own_version: ManagedFolder | None = None

    def load(self) -> Any:
        """Return the latest value, or None if nothing has been saved."""
        _, name = self._latest()
        return json.loads(self._folder.read_text(name)) if name else None

    def save(self, value: Any) -> None:
        version_folder = ManagedFolder(
            self._folder.spark, f"{self._folder.path}/{self._latest()[0] + 1}"
        )
        version_folder.write_text(self._FILE, json.dumps(value))
        if self._own_version:
            self._own_version.remove()
        self._own_version = version_folder

    def _latest(self) -> tuple[int, str]:
        names = (entry.name for entry in self._folder.glob(f"*/{self._FILE}"))
        return max(
            ((int(name.partition("-")[0]), name) for name in names), default=(0, "")
        )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[ManagedFolder]:
    """Yield a temporary folder on shared storage for intermediate tables, and delete it on exit."""
    folder = ManagedFolder(spark, f"{_get_shared_folder(spark)}/scratch")
    try:
        yield folder
    finally:
        folder.remove()
