"""Utilities for any file system that Spark can access (local, HDFS or an object store).

Caller-supplied paths are never deleted. Replaced output is moved to a sibling ``_superseded``
folder, which Spark's readers skip and a retention policy can expire.
"""

import time
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
SUPERSEDED_FOLDER = "_superseded"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def parent(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the first non-empty, non-hidden file found at or under a path or glob, or None if there is none."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise FileNotFoundError(f"no such input: {pattern}")
    for match in matches:
        file_iterator = fs.listFiles(match.getPath(), True)
        while file_iterator.hasNext():
            status = file_iterator.next()
            path = status.getPath().toString()
            relative_path = path.removeprefix(match.getPath().toString())
            if (
                status.getLen()
                and "/_" not in relative_path
                and "/." not in relative_path
            ):
                return path
    return None


def read_last_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the last `num_bytes` bytes of a file, or the whole file if it is shorter."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        stream.seek(max(0, fs.getFileStatus(hadoop_path).getLen() - num_bytes))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def archive_existing(spark: SparkSession, path: str) -> None:
    """Move any existing output to the sibling ``_superseded`` folder so the path can be reused."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    hadoop_path = fs.makeQualified(hadoop_path)
    archive_folder = f"{hadoop_path.getParent().toString()}/{SUPERSEDED_FOLDER}"
    _, archive_path = _get_fs_and_path(
        spark, f"{archive_folder}/{generate_unique_name(hadoop_path.getName())}"
    )
    fs.mkdirs(archive_path.getParent())
    if not fs.rename(hadoop_path, archive_path):
        raise OSError(f"could not move {path} to {archive_folder}")


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or folder to its final path on the same file system, archiving any existing output."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    archive_existing(spark, path)
    if not fs.rename(_get_fs_and_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not write {path}")


def create(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()


def write_complete_folder(
    spark: SparkSession, folder: str, file_name: str, text: str
) -> None:
    """Write one small file and a ``_SUCCESS`` marker to a folder without running a Spark job."""
    create(spark, f"{folder}/{file_name}", text)
    create(spark, f"{folder}/{SUCCESS_MARKER}", "")


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, such as a run report, via a staging path so readers never see a partial write."""
    staging_path = f"{parent(spark, path)}/{generate_unique_name('_draft')}"
    create(spark, staging_path, text)
    publish(spark, staging_path, path)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_small_file` or `write_complete_folder`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named temporary folder, deleted when the application exits or `remove` is called."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{generate_unique_name(prefix)}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
