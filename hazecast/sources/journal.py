"""A commit log of small JSON records that tracks fully written Parquet directories.

A job first writes its data to an unreferenced path, then commits it by appending a record. If the
job fails in between, readers still see the previous record and its data.
"""

import bisect
import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `Path` and `FileSystem` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    path, fs = _hadoop_path(spark, location)
    return fs.exists(path)


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory to an unused path, which may be on another file system."""
    source_path, source_fs = _hadoop_path(spark, source)
    target_path, target_fs = _hadoop_path(spark, target)
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(source_fs, source_path, target_fs, target_path, False, source_fs.getConf())


def set_modification_times(
    spark: SparkSession, location: str, mtimes_by_uri: Mapping[str, int]
) -> None:
    """Set the modification times, in epoch milliseconds, of files under `location`."""
    _, fs = _hadoop_path(spark, location)
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    as_uri = spark._jvm.java.net.URI
    for uri, mtime in mtimes_by_uri.items():
        fs.setTimes(as_path(as_uri(uri)), mtime, -1)


class Journal:
    """An append-only log of numbered records on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder, self._files = _hadoop_path(spark, f"{location}/_journal")

    def _path(self, version: int):
        return self._folder.suffix(f"/{version:010d}.json")

    def _is_free(self, version: int) -> bool:
        return not self._files.exists(self._path(version))

    def _length(self) -> int:
        bound = 1
        while not self._is_free(bound - 1):
            bound *= 2
        return bisect.bisect_left(
            range(bound - 1), True, lo=bound // 2, key=self._is_free
        )

    def latest(self) -> dict[str, Any] | None:
        """Return the latest record, or None if the journal is empty."""
        length = self._length()
        if not length:
            return None
        stream = self._files.open(self._path(length - 1))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(
        self, record: dict[str, Any], after: dict[str, Any] | None = None
    ) -> None:
        """Append a record atomically. If given, `after` must still be the latest record."""
        target_path = self._path(self._length())
        if after is not None and after != self.latest():
            raise OSError(f"another writer has added to {self._folder}")
        temp_path = self._folder.suffix(f"/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise OSError(f"another writer is adding to {self._folder}")
