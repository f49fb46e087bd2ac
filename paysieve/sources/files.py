"""Helpers for folder listings and small-file I/O on any Hadoop file system available to the session."""

import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the result of :func:`qualify_path` as a percent-encoded URI."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of the file at a percent-encoded URI."""
    fs, hadoop_path = locate(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_max_name(spark: SparkSession, folder: str, suffix: str) -> str | None:
    """Return the lexicographically last name ending in ``suffix``, without the suffix. Fast even on large folders."""
    fs, pattern = locate(spark, f"{folder}/*{suffix}")
    sorted_statuses = fs.globStatus(pattern)
    return (
        sorted_statuses[-1].getPath().getName().removesuffix(suffix)
        if sorted_statuses
        else None
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, target_path = locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(locate(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_file(spark, path).decode()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)
