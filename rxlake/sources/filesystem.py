"""File and directory helpers for any Hadoop file system that the session is configured to use."""

import hashlib
import re
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file's full path, size in bytes, and modification time in epoch milliseconds."""

    path: str
    size: int
    modified_at: int

    def matches(self, pattern: str) -> bool:
        """Return whether the file name matches the case-sensitive glob pattern."""
        return fnmatchcase(self.path.rpartition("/")[2], pattern)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith((".", "_"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory. The path must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Convert a fully qualified path to the URI format that Spark uses in `_metadata.file_path`."""
    return _get_fs_and_path(spark, path)[1].toUri().toString()


def escape_pattern(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def list_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """Recursively list the files at or under the path in sorted order, skipping hidden files and directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def walk(folder) -> Iterator[FileEntry]:
        for status in fs.listStatus(folder):
            entry_path = status.getPath().toString()
            if _is_hidden(entry_path.rpartition("/")[2]):
                continue
            if status.isDirectory():
                yield from walk(status.getPath())
            else:
                yield FileEntry(
                    entry_path, status.getLen(), status.getModificationTime()
                )

    return sorted(walk(hadoop_path)) if fs.exists(hadoop_path) else []


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash of the file listing that changes when a file under the path is added, removed or rewritten."""
    return hashlib.sha256(repr(list_files(spark, path)).encode()).hexdigest()[:32]


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or at most the first `limit` bytes of any file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically. An existing file is never overwritten."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_tree(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch table created by this run. Never pass a user-supplied or data-derived path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
