"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import hashlib
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file's percent-encoded URI, size in bytes, and modification time in epoch milliseconds."""

    uri: str
    size: int
    modified: int


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match ``pattern``, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a path or glob pattern matches any file or directory."""
    fs, path = _get_fs_and_path(spark, location)
    return len(fs.globStatus(path) or ()) > 0


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def list_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    """List the files in ``folder`` non-recursively, skipping hidden files that Spark's readers ignore."""
    fs, path = _get_fs_and_path(spark, f"{escape_glob(folder)}/[^_.]*")
    statuses = (status for status in fs.globStatus(path) or () if status.isFile())
    return [
        FileInfo(s.getPath().toUri().toString(), s.getLen(), s.getModificationTime())
        for s in statuses
    ]


def fingerprint(spark: SparkSession, uris: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of a table's ``inputFiles`` to detect changes."""
    input_paths = {tuple(unquote(uri).rsplit("/", 1)) for uri in uris}
    file_infos = [
        file
        for folder in {folder for folder, _ in input_paths}
        for file in list_files(spark, folder)
        if (folder, unquote(file.uri).rpartition("/")[2]) in input_paths
    ]
    return hashlib.sha256(
        repr((sorted(uris), sorted(file_infos))).encode()
    ).hexdigest()[:16]


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def create_temp_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted when the JVM exits. Fails if it already exists."""
    fs, path = _get_fs_and_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def create(spark: SparkSession, file: str, text: str = "") -> None:
    """Atomically create a small text file. Fails if it already exists."""
    fs, target = _get_fs_and_path(spark, file)
    _, temp_path = _get_fs_and_path(
        spark, f"{file.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(temp_path, target):
        raise OSError(f"could not create {file}")


def move_into(spark: SparkSession, file: str, folder: str) -> None:
    """Move a file into ``folder``, creating the directory if needed. Fails if the target file exists."""
    fs, source = _get_fs_and_path(spark, file)
    _, target = _get_fs_and_path(spark, f"{folder}/{source.getName()}")
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not move {file} into {folder}")


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
