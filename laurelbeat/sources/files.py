"""Utilities for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A uniquely named directory under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self, name: str) -> None:
        """Delete a file or subdirectory without waiting for the application to exit."""
        self._file_system.delete(self._location.suffix(f"/{name}"), True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file under ``paths`` is added, removed or modified. Reads only metadata."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


@dataclass(frozen=True)
class Journal:
    """An append-only log stored as a directory of JSON entries, with versions starting at 1."""

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the version and content of the latest entry, or ``(0, {})`` if the journal is empty.

        A stream adds an entry per micro-batch, so this uses binary search rather than listing the directory.
        """
        upper_bound = 1
        while self.is_taken(upper_bound):
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound),
                True,
                lo=upper_bound // 2 + 1,
                key=lambda version: not self.is_taken(version),
            )
            - 1
        )
        return version, (
            json.loads(read_text(self.spark, self._path(version))) if version else {}
        )

    def is_taken(self, version: int) -> bool:
        """Check whether an entry exists for ``version``."""
        return exists(self.spark, self._path(version))

    def add(self, version: int, entry: dict[str, Any]) -> None:
        """Write the entry for ``version``; fail if another writer has already committed that version."""
        create_file(self.spark, self._path(version), json.dumps(entry, indent=1))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
