"""Directory listing and small text file I/O on any file system that Spark supports.

PySpark has no public API for these, so this is the only module that calls Hadoop directly.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Matches Spark write output: data files, markers, checksums and staging folders.
_TABLE_FILES_GLOB = "{part-,_,.part-,._,.spark-staging-}*"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark output, to avoid overwriting user files."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    table_file_count = count_matches(spark, f"{path}/{_TABLE_FILES_GLOB}")
    if (
        file_system.isFile(hadoop_path)
        or count_matches(spark, f"{path}/*") > table_file_count
    ):
        raise FileExistsError(
            f"Will not replace {path}: it is not the output of an earlier run"
        )


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete only that folder on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON object, returning ``{}`` if the file is missing, truncated or malformed."""
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError:
        return {}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
