"""File utilities built on the Hadoop FileSystem API, so they work on any storage that Spark can read and write."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Write option that forces the _SUCCESS marker checked by ``is_complete``, even if the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_PATH_CLASS = "org.apache.hadoop.fs.Path"

# Only folders created by this process are ever deleted: temporary ones, and persistent ones that are unmodified.
_temporary_folders: set[str] = set()
_owned_folder_signatures: dict[str, tuple[int, ...]] = {}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def partition_number(path: str) -> int:
    """Parse the integer partition value from a path, such as 7 for ``.../batch=7``."""
    return int(path.rpartition("=")[2])


def create(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def create_temporary(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _temporary_folders.add(folder)


def remove_temporary(spark: SparkSession, folder: str) -> None:
    """Delete a temporary folder now. Raise ``ValueError`` unless this process created it with ``create_temporary``."""
    if folder not in _temporary_folders:
        raise ValueError(f"{folder} is not a temporary folder of this application")
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
    _temporary_folders.remove(folder)


def move(spark: SparkSession, folder: str, destination: str) -> None:
    """Move a folder to ``destination``, which must not already exist."""
    file_system, source = _resolve_path(spark, folder)
    _, target = _resolve_path(spark, destination)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"could not move {folder} to {destination}")
    if folder in _owned_folder_signatures:
        _owned_folder_signatures[destination] = _owned_folder_signatures.pop(folder)


def mark_as_owned(spark: SparkSession, folder: str) -> None:
    """Record that this process has just written the whole folder."""
    _owned_folder_signatures[folder] = _get_folder_signature(spark, folder)


def remove_if_owned(spark: SparkSession, folder: str) -> bool:
    """Delete a folder if it is unmodified since this process wrote it, and return whether it was deleted."""
    if folder not in _owned_folder_signatures or _owned_folder_signatures.pop(
        folder
    ) != _get_folder_signature(spark, folder):
        return False
    file_system, hadoop_path = _resolve_path(spark, folder)
    return file_system.delete(hadoop_path, True)


def _get_folder_signature(spark: SparkSession, folder: str) -> tuple[int, ...]:
    file_system, hadoop_path = _resolve_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return (
        summary.getFileCount(),
        summary.getLength(),
        file_system.getFileStatus(hadoop_path).getModificationTime(),
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by ``write_text``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the paths, sizes and modification times of all files under ``paths``, without reading their contents."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        return "no files"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, {digest}"
