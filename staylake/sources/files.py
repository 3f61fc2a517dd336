"""Existence checks and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def size(spark: SparkSession, path: str) -> int:
    """Bytes of a file or of all files in a folder; none if it does not exist."""
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def children(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it does not exist."""
    fs, p = _fs_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def make_dir(spark: SparkSession, folder: str) -> None:
    fs, p = _fs_path(spark, folder)
    fs.mkdirs(p)


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty file."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()
