"""Helpers for listing paths and reading and writing small JSON files on any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def _matching(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``."""
    return sorted(
        status.getPath().toString() for status in _matching(spark, folder, pattern)
    )


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths of the immediate subfolders of ``folder``."""
    return sorted(
        status.getPath().toString()
        for status in _matching(spark, folder, "*")
        if status.isDirectory()
    )


def any_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under ``folder`` matches ``pattern``, without fetching possibly millions from the JVM."""
    return len(_matching(spark, folder, pattern)) > 0


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, length and modification time of every data file under ``paths``, without opening any file."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder under ``parent``, and delete only that folder on exit."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def claim_folder(spark: SparkSession, folder: str) -> Callable[[], None] | None:
    """Return a callback that deletes a folder the caller is about to create, or None if the path already exists."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return None if fs.exists(hadoop_path) else lambda: fs.delete(hadoop_path, True)


def write_json(
    spark: SparkSession, path: str, document: Any, replace: bool = False
) -> None:
    """Write a small JSON document. The path must not already exist unless ``replace`` is set."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, replace)
    try:
        stream.write(json.dumps(document, ensure_ascii=False).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def try_read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document that is overwritten in place. Return None if it is missing or partially written."""
    try:
        return read_json(spark, path) if exists(spark, path) else None
    except (Py4JJavaError, ValueError):
        return None
