"""Helpers for small metadata files and new folders on Spark's configured Hadoop file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_file_size(spark: SparkSession, address: str) -> int:
    """Return a file's size in bytes, given its URI as returned by ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, spark._jvm.java.net.URI(address))
    return fs.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path so the catalog does not resolve it against the warehouse directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft_{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON file. Raise ``FileExistsError`` if it already exists."""
    write_bytes(spark, path, json.dumps(document).encode())


class OwnedFolder:
    """A uniquely named folder owned by the current run.

    This is the only kind of folder the library deletes, because all of its contents were
    written by the run that holds this object.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex[:16]}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)

    def __truediv__(self, child: str) -> str:
        return f"{self.path}/{child}"

    def clear(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._location, True)

    def publish_as(self, name: str) -> None:
        """Rename the completed folder to its final name. Raise if the target already exists."""
        target = self._location.getParent().suffix(f"/{name}")
        if self._file_system.exists(target) or not self._file_system.rename(
            self._location, target
        ):
            raise FileExistsError(target.toString())

    def clear_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
