"""Helpers for inspecting paths and reading or writing small JSON files on any Hadoop file system."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def names(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily yield the names of directory entries that Spark would read. A missing directory yields nothing."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        entries = file_system.listStatusIterator(hadoop_path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name


def list_hidden_paths(spark: SparkSession, directory: str) -> Iterator[str]:
    """Recursively yield relative paths that Spark skips for a leading dot or underscore, except ``_SUCCESS``."""
    file_system, hadoop_path = get_fs_and_path(spark, directory)
    depth = 1
    while file_system.globStatus(hadoop_path.suffix("/*" * depth)):
        for entry in file_system.globStatus(
            hadoop_path.suffix("/*" * (depth - 1) + "/[._]*")
        ):
            parts = entry.getPath().toUri().getPath().split("/")[-depth:]
            if parts[-1] != "_SUCCESS":
                yield "/".join(parts)
        depth += 1


def has_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any entry in a directory matches a glob pattern."""
    file_system, hadoop_path = get_fs_and_path(spark, directory)
    return bool(file_system.globStatus(hadoop_path.suffix(f"/{pattern}")))


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def has_data(spark: SparkSession, path: str) -> bool:
    return any(names(spark, path))


def validate_overwrite_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is new or looks like a table that Spark wrote, else raise ``FileExistsError``.

    Overwriting clears the directory, so this prevents data loss from a mistyped output path.
    """
    for name in names(spark, path):
        if not name.startswith(("part-", "dia=")):
            raise FileExistsError(
                f"{path} holds {name}, which is not earlier output; it will not be replaced"
            )
    return path


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON value to a file, overwriting any existing content."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json`. Return None if the file is missing or partially written."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
