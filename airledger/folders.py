"""File and directory helpers for any file system that Spark can resolve."""

from __future__ import annotations

from contextlib import closing
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def create(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualified(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and authority so it resolves identically on every node."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def qualify_path_for_arrow(spark: SparkSession, path: str) -> str:
    """Return the :func:`qualified` path after checking that PyArrow, used by Python tasks, can access its file system."""
    path = qualified(spark, path)
    try:
        get_arrow_filesystem(path)
    except (OSError, ValueError, NotImplementedError) as error:
        raise ValueError(
            f"This job opens files through PyArrow, which cannot reach {path}: {error}"
        ) from error
    return path


def get_arrow_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :func:`qualified` path to a PyArrow file system and a path within it, for use in Python tasks."""
    scheme, _, location = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, '/:@')}"
    )


def read_in_task(path: str) -> bytes | None:
    """Read the file at a :func:`qualified` path with PyArrow, returning None if it does not exist."""
    file_system, arrow_path = get_arrow_filesystem(path)
    try:
        with file_system.open_input_file(arrow_path) as stream:
            return stream.read()
    except FileNotFoundError:
        return None
