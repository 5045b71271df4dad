"""File and directory utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from chopcast.errors import MissingInputError


def _hadoop_fs_package(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_fs_package(spark).Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker from a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str) -> None:
    write_bytes(spark, f"{folder}/_SUCCESS", b"")


def require_path(spark: SparkSession, path: str, what: str) -> None:
    if not exists(spark, path):
        raise MissingInputError(f"There is no {what} at {path}")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_file_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the file names in ``folder`` that match a glob pattern, filtering in the JVM."""
    fs, hadoop_path = _resolve_path(spark, folder)
    statuses = fs.listStatus(hadoop_path, _hadoop_fs_package(spark).GlobFilter(pattern))
    return [status.getPath().getName() for status in statuses if status.isFile()]


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path under ``parent``, hidden from Spark's listings and deleted on exit."""
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within its file system, overwriting the destination if it exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    hadoop = _hadoop_fs_package(spark)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(hadoop_path.toUri(), fs.getConf())
    context.rename(hadoop_path, fs.makeQualified(hadoop.Path(new_path)), options)


def copy(spark: SparkSession, path: str, new_path: str) -> None:
    with _atomic_write_path(spark, new_path) as temp_path:
        source = _resolve_path(spark, path)
        target = _resolve_path(spark, temp_path)
        _hadoop_fs_package(spark).FileUtil.copy(
            *source, *target, False, source[0].getConf()
        )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so readers never see a partial write."""
    with _atomic_write_path(spark, path) as temp_path:
        fs, hadoop_path = _resolve_path(spark, temp_path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 text file, such as one written by ``write_text``."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def _atomic_write_path(spark: SparkSession, path: str) -> Iterator[str]:
    # Spark's file listing ignores files with this suffix.
    temp_path = f"{path}._COPYING_"
    yield temp_path
    rename(spark, temp_path, path)
