"""File utilities for any Hadoop-compatible file system, covering operations the DataFrame API lacks."""

import hashlib
import re
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """File metadata from a listing. `name` is the path relative to the listed folder."""

    name: str
    path: str
    size: int
    modified: int


def list_files(
    spark: SparkSession, folder: str, with_hidden: bool = False
) -> list[FileInfo]:
    """List a folder's files recursively, sorted by name. As in Spark, names starting with `_` or `.` are hidden.

    Folders at the same depth are listed concurrently, since each listing is a round trip on an object store.
    """
    file_system, root = _resolve_hadoop_path(spark, folder)

    def list_folder(prefix: str, parent) -> tuple[list[FileInfo], dict]:
        folder_files, subfolders = [], {}
        for status in file_system.listStatus(parent):
            path = status.getPath()
            name = path.getName()
            if name.startswith(("_", ".")) and not with_hidden:
                continue
            if status.isDirectory():
                subfolders[f"{prefix}{name}/"] = path
            else:
                folder_files.append(
                    FileInfo(
                        prefix + name,
                        path.toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
        return folder_files, subfolders

    all_files, pending_folders = (
        list_folder("", root) if file_system.exists(root) else ([], {})
    )
    with ThreadPoolExecutor() as pool:
        while pending_folders:
            results, pending_folders = (
                list(pool.map(list_folder, pending_folders, pending_folders.values())),
                {},
            )
            for folder_files, subfolders in results:
                all_files += folder_files
                pending_folders |= subfolders
    return sorted(all_files)


def fingerprint(files: Iterable[FileInfo]) -> str:
    """Return a short hash of the files' names, paths, sizes and modification times, for change detection."""
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()[:16]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def total_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raises FileExistsError if the path already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{target_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)


class ManagedFolder:
    """A new, uniquely named folder under `parent`. Each instance can delete only the path it generated."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self.path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        self._file_system, self._resolved = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.cancelDeleteOnExit(self._resolved)
        self._file_system.delete(self._resolved, True)


class TemporaryFolder(ManagedFolder):
    """A managed folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "contactlake-")
        self._file_system.mkdirs(self._resolved)
        self._file_system.deleteOnExit(self._resolved)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
