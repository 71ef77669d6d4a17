"""File utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file and directory paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    return len(_glob_statuses(spark, pattern)) > 0


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` refers to a single file rather than a directory."""
    statuses = _glob_statuses(spark, path)
    return len(statuses) == 1 and statuses[0].isFile()


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories. Fail if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def get_directory_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each directory that matches a glob pattern."""
    fs, _ = _get_filesystem_and_path(spark, pattern)
    directories = [status.getPath() for status in _glob_statuses(spark, pattern)]
    return {
        directory.toString(): fs.getContentSummary(directory).getLength()
        for directory in directories
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, path: str, text: str, renew: bool = False
) -> None:
    """Write a small text file atomically. Fail if it exists, unless ``renew`` is set (for pointer files)."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = (
        hadoop.Options.Rename.OVERWRITE if renew else hadoop.Options.Rename.NONE
    )
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(hadoop_path), rename_options
    )


def remove_owned_directory(spark: SparkSession, owned_dir: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller named and wrote itself."""
    fs, hadoop_path = _get_filesystem_and_path(spark, owned_dir)
    fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _glob_statuses(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []
