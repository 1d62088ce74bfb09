"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the total size of a directory in bytes."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file. Raises if the file already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory. Use only on directories created by the current job."""
    fs, path = _resolve_hadoop_path(spark, location)
    fs.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
