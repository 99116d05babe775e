"""Helpers for small-file I/O and path listing on the Hadoop file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession

from axlework.errors import MissingPathError


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a literal path or glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, pattern: str, description: str) -> None:
    if not exists(spark, pattern):
        raise MissingPathError(f"{description} not found: {pattern}")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write to a temporary file and rename it to ``path``, so readers never see a partial write."""
    temp_path = f"{path}-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    hadoop, (fs, hadoop_path) = spark._jvm.org.apache.hadoop.fs, _locate(spark, path)
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), spark._jsc.hadoopConfiguration()
    )
    file_context.rename(hadoop.Path(temp_path), hadoop_path, rename_options)


def remove_temp_directory(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only for uniquely named directories the caller created in this run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
